-- Debt per customer matched with the newest invoice lines, one by one.
WITH lines AS (
    SELECT customer_id, date_diff('day', CAST(invoice_date AS DATE), DATE '2025-06-30') AS age,
           coalesce(amount, 0) + coalesce(st_amount, 0) AS value, invoice_item_id
    FROM invoice_lines WHERE invoice_status = 'POSTED' AND CAST(invoice_date AS DATE) <= DATE '2025-06-30'),
counted AS (
    SELECT d.customer_id, age, greatest(0, least(value, -opening_balance - (
               sum(value) OVER (PARTITION BY d.customer_id ORDER BY age, invoice_item_id) - value))) AS part
    FROM lines JOIN distributors d USING (customer_id) WHERE value > 0 AND opening_balance < 0),
sums AS (
    SELECT customer_id, sum(part) AS total, sum(part) FILTER (age <= 30) AS a,
           sum(part) FILTER (age BETWEEN 31 AND 60) AS b, sum(part) FILTER (age BETWEEN 61 AND 90) AS c,
           sum(part) FILTER (age > 90) AS d
    FROM counted GROUP BY customer_id)
SELECT customer_id, company_id, branch_id, -opening_balance AS total_due, coalesce(a, 0) AS due_0_30,
       coalesce(b, 0) AS due_31_60, coalesce(c, 0) AS due_61_90, coalesce(d, 0) AS due_over_90,
       -opening_balance - coalesce(total, 0) AS due_unmatched
FROM distributors LEFT JOIN sums USING (customer_id) WHERE opening_balance < 0

-- Current price per (customer type, item): approved header and line, highest
-- price_id then price_line_id; the suspense rate is type 10's current rate.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_type, item_id
                                 ORDER BY price_id DESC, price_line_id DESC) AS rn
    FROM price_list
    WHERE header_status = 'APPROVED' AND line_status = 'APPROVED'
), cur AS (SELECT * FROM ranked WHERE rn = 1)
SELECT c.customer_type, c.item_id, c.item_rate, c.security_rate, c.vat_amount_1,
       c.vat_amount_2, s.item_rate AS susp_rate
FROM cur c LEFT JOIN cur s ON s.item_id = c.item_id AND s.customer_type = 10

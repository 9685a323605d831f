-- Posted quantity, amounts and distinct invoices per distributor and month.
SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(sum(qty) AS DECIMAL(28,3)) AS qty,
       CAST(sum(amount) AS DECIMAL(28,4)) AS amount,
       CAST(sum(st_amount) AS DECIMAL(28,4)) AS st_amount,
       CAST(sum(security_amount) AS DECIMAL(28,4)) AS security_amount,
       count(DISTINCT sales_invoice_id) AS invoices
FROM invoice_lines
WHERE invoice_status = 'POSTED'
GROUP BY customer_id, month

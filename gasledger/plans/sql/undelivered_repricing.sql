-- Lines with nothing delivered of orders dated before 2025-01-01 that have an
-- invoice line on or after it, at the current price.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_type, item_id
                                 ORDER BY price_id DESC, price_line_id DESC) AS rn
    FROM price_list
    WHERE header_status = 'APPROVED' AND line_status = 'APPROVED'
), cur AS (SELECT * FROM ranked WHERE rn = 1),
selected AS (
    SELECT o.sales_order_id, o.customer_type FROM sales_orders o
    WHERE o.order_date < DATE '2025-01-01'
      AND EXISTS (SELECT 1 FROM invoice_lines i WHERE i.sales_order_id = o.sales_order_id
                  AND i.invoice_date >= TIMESTAMP '2025-01-01 00:00:00')
)
SELECT l.sales_order_item_id, l.sales_order_id, p.item_rate AS new_rate,
       CAST(l.qty * p.item_rate AS DECIMAL(18,4)) AS new_amount, p.security_rate AS new_rate1,
       p.vat_amount_1 AS new_vat_amount_1, p.vat_amount_2 AS new_vat_amount_2
FROM sales_order_lines l
JOIN selected s ON s.sales_order_id = l.sales_order_id
JOIN cur p ON p.customer_type = s.customer_type AND p.item_id = l.item_id
WHERE l.delivered_qty = 0

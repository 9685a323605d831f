-- Invoiced order lines of May 2025 whose rate, or an invoice line's suspense
-- rate, differs from the current price. NULL never differs.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_type, item_id
                                 ORDER BY price_id DESC, price_line_id DESC) AS rn
    FROM price_list
    WHERE header_status = 'APPROVED' AND line_status = 'APPROVED'
), cur AS (SELECT * FROM ranked WHERE rn = 1),
price AS (
    SELECT c.customer_type, c.item_id, c.item_rate, c.security_rate, c.vat_amount_1,
           c.vat_amount_2, s.item_rate AS susp_rate
    FROM cur c LEFT JOIN cur s ON s.item_id = c.item_id AND s.customer_type = 10
), cand AS (
    SELECT l.sales_order_item_id, l.sales_order_id, l.item_id, l.qty, l.rate, p.item_rate,
           p.security_rate, p.vat_amount_1 AS pv1, p.vat_amount_2 AS pv2, p.susp_rate
    FROM sales_order_lines l
    JOIN sales_orders o ON o.sales_order_id = l.sales_order_id
    JOIN price p ON p.customer_type = o.customer_type AND p.item_id = l.item_id
    WHERE o.order_date >= DATE '2025-05-01' AND o.order_date < DATE '2025-06-01'
      AND o.order_status <> 'CANCELED' AND o.legacy_do_no IS NULL
), flags AS (
    SELECT c.sales_order_item_id,
           bool_or(coalesce(i.susp_rate <> c.susp_rate, false)) AS susp_differs
    FROM cand c JOIN invoice_lines i ON i.sales_order_item_id = c.sales_order_item_id
    GROUP BY c.sales_order_item_id
)
SELECT c.sales_order_item_id, c.sales_order_id, c.item_id, c.rate AS old_rate,
       c.item_rate AS new_rate, CAST(c.qty * c.item_rate AS DECIMAL(18,4)) AS new_amount,
       c.security_rate AS new_rate1, c.pv1 AS new_vat_amount_1, c.pv2 AS new_vat_amount_2
FROM cand c JOIN flags f ON f.sales_order_item_id = c.sales_order_item_id
WHERE coalesce(c.rate <> c.item_rate, false) OR f.susp_differs

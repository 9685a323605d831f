-- Open quantity, value and order count per tenant and item over open orders.
WITH open_lines AS (
    SELECT o.company_id, o.branch_id, l.item_id, l.sales_order_id, l.rate,
           coalesce(l.qty, 0) - coalesce(l.delivered_qty, 0) - coalesce(l.adjusted_qty, 0) AS oq
    FROM sales_order_lines l JOIN sales_orders o ON o.sales_order_id = l.sales_order_id
    WHERE o.order_status IN ('CREATED', 'SUBMITTED', 'APPROVED')
)
SELECT company_id, branch_id, item_id, CAST(sum(oq) AS DECIMAL(28,3)) AS open_qty,
       CAST(sum(oq * coalesce(rate, 0)) AS DECIMAL(38,4)) AS open_value,
       count(DISTINCT sales_order_id) AS orders
FROM open_lines WHERE oq > 0
GROUP BY company_id, branch_id, item_id

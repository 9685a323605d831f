-- Orders named by delivery lines: closed when ordered and delivered totals are equal.
WITH sums AS (
    SELECT sales_order_id, sum(qty) AS total_qty, sum(delivered_qty) AS total_delivered
    FROM sales_order_lines GROUP BY sales_order_id
)
SELECT o.sales_order_id, CAST(s.total_qty AS DECIMAL(28,3)) AS total_qty,
       CAST(s.total_delivered AS DECIMAL(28,3)) AS total_delivered,
       CASE WHEN s.total_qty = s.total_delivered THEN 'CLOSED' ELSE o.order_status END
           AS new_status
FROM sales_orders o LEFT JOIN sums s ON s.sales_order_id = o.sales_order_id
WHERE o.sales_order_id IN (SELECT sales_order_id FROM delivery_lines)

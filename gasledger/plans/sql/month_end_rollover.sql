-- April 2025 order lines with uncancelled May deliveries, moved to new orders
-- numbered after the highest order id in old line id order.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_type, item_id
                                 ORDER BY price_id DESC, price_line_id DESC) AS rn
    FROM price_list
    WHERE header_status = 'APPROVED' AND line_status = 'APPROVED'
), cur AS (SELECT * FROM ranked WHERE rn = 1),
moved AS (
    SELECT sales_order_item_id, sum(qty) AS moved_qty FROM delivery_lines
    WHERE delivery_status <> 'CANCELED'
      AND challan_date >= TIMESTAMP '2025-05-01 00:00:00'
      AND challan_date < TIMESTAMP '2025-06-01 00:00:00'
    GROUP BY sales_order_item_id
), rolled AS (
    SELECT l.sales_order_item_id, l.sales_order_id, l.item_id, l.qty, l.delivered_qty,
           m.moved_qty, p.item_rate
    FROM sales_order_lines l
    JOIN sales_orders o ON o.sales_order_id = l.sales_order_id
    JOIN moved m ON m.sales_order_item_id = l.sales_order_item_id
    LEFT JOIN cur p ON p.customer_type = o.customer_type AND p.item_id = l.item_id
    WHERE o.order_date >= DATE '2025-04-01' AND o.order_date < DATE '2025-05-01'
      AND o.order_status <> 'CANCELED' AND m.moved_qty > 0
)
SELECT sales_order_item_id AS old_sales_order_item_id, sales_order_id AS old_sales_order_id,
       item_id, CAST(moved_qty AS DECIMAL(18,3)) AS moved_qty, item_rate AS new_rate,
       CAST(delivered_qty - moved_qty AS DECIMAL(18,3)) AS old_delivered_after,
       CAST(qty - (delivered_qty - moved_qty) AS DECIMAL(18,3)) AS old_adjusted_after,
       CAST((SELECT max(sales_order_id) FROM sales_orders)
            + row_number() OVER (ORDER BY sales_order_item_id) AS BIGINT) AS new_sales_order_id
FROM rolled

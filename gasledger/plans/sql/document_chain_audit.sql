-- Every delivery and invoice line held against its order line.
WITH docs AS (
    SELECT sales_order_item_id, sales_order_id, item_id, rate, qty AS d, 0 AS i FROM delivery_lines
    WHERE delivery_status <> 'CANCELED' AND sales_order_item_id IS NOT NULL
    UNION ALL
    SELECT sales_order_item_id, sales_order_id, item_id, rate, 0, qty FROM invoice_lines
    WHERE invoice_status <> 'CANCELED' AND sales_order_item_id IS NOT NULL),
judged AS (
    SELECT sales_order_item_id, any_value(o.delivered_qty) AS recorded_qty, coalesce(sum(d), 0) AS delivered_qty,
           coalesce(sum(i), 0) AS invoiced_qty, count(o.item_id) = 0 AS no_order_line,
           coalesce(bool_or(x.sales_order_id <> o.sales_order_id), false)
               OR coalesce(bool_or(x.item_id <> o.item_id), false) AS wrong_link,
           coalesce(bool_or(x.rate <> o.rate), false) AS rate_differs
    FROM docs x FULL JOIN sales_order_lines o USING (sales_order_item_id) GROUP BY sales_order_item_id)
SELECT sales_order_item_id, recorded_qty, delivered_qty, invoiced_qty, no_order_line,
       coalesce(recorded_qty <> delivered_qty, false) AS delivery_differs,
       invoiced_qty > delivered_qty AS over_invoiced, wrong_link, rate_differs
FROM judged
WHERE no_order_line OR coalesce(recorded_qty <> delivered_qty, false) OR invoiced_qty > delivered_qty
   OR wrong_link OR rate_differs

-- Opening balance + credit limit - uninvoiced deliveries (any tenant) - open
-- order value (own tenant, positive open quantity only).
WITH uninv AS (
    SELECT customer_id,
           sum(coalesce(amount, 0) + coalesce(amount1, 0) + coalesce(vat_amount, 0)) AS u
    FROM delivery_lines
    WHERE delivery_status NOT IN ('INVOICED', 'CANCELED', 'CLOSED')
    GROUP BY customer_id
), open_lines AS (
    SELECT o.customer_id, o.company_id, o.branch_id,
           coalesce(l.qty, 0) - coalesce(l.delivered_qty, 0) - coalesce(l.adjusted_qty, 0) AS oq,
           coalesce(l.rate, 0) + coalesce(l.vat_amount_1, 0) + coalesce(l.vat_amount_2, 0)
               + coalesce(l.rate1, 0) AS unit
    FROM sales_order_lines l JOIN sales_orders o ON o.sales_order_id = l.sales_order_id
    WHERE o.order_status IN ('CREATED', 'SUBMITTED', 'APPROVED')
), oo AS (
    SELECT customer_id, company_id, branch_id, sum(oq * unit) AS v
    FROM open_lines WHERE oq > 0 GROUP BY customer_id, company_id, branch_id
)
SELECT d.customer_id, d.company_id, d.branch_id,
       CAST(coalesce(u.u, 0) AS DECIMAL(28,4)) AS uninvoiced,
       CAST(coalesce(oo.v, 0) AS DECIMAL(38,4)) AS open_orders,
       CAST(coalesce(d.opening_balance, 0) + coalesce(d.credit_limit, 0)
            - coalesce(u.u, 0) - coalesce(oo.v, 0) AS DECIMAL(38,4)) AS available
FROM distributors d
LEFT JOIN uninv u ON u.customer_id = d.customer_id
LEFT JOIN oo ON oo.customer_id = d.customer_id AND oo.company_id = d.company_id
            AND oo.branch_id = d.branch_id

-- Pieces, kg, revenue and 4-place revenue per whole tonne per tenant, month and level.
WITH mart AS (
    SELECT l.company_id, l.branch_id, CAST(date_trunc('month', l.invoice_date) AS DATE) AS month,
           i.report_level, l.qty, l.amount, l.qty * coalesce(i.kg_per_unit, 0) AS kgs
    FROM invoice_lines l LEFT JOIN gas_items i ON i.item_id = l.item_id
    WHERE l.invoice_status = 'POSTED' AND i.report_level IS NOT NULL
), agg AS (
    SELECT company_id, branch_id, month, report_level,
           sum(CASE WHEN report_level = '101' THEN 0 ELSE qty END) AS pcs,
           sum(kgs) AS kgs, sum(amount) AS revenue
    FROM mart GROUP BY company_id, branch_id, month, report_level
), t AS (
    SELECT *, CAST(kgs * 1000000 AS HUGEINT) AS k_i, CAST(revenue * 10000 AS HUGEINT) AS r_i
    FROM agg
), tt AS (
    -- whole tonnes, rounded half away from zero: kg * 1e6 / 1e9
    SELECT *, sign(k_i) * ((2 * abs(k_i) + 1000000000) // 2000000000) AS tonnes FROM t
)
SELECT company_id, branch_id, month, report_level,
       CAST(pcs AS DECIMAL(28,3)) AS pcs, CAST(kgs AS DECIMAL(38,6)) AS kgs,
       CAST(revenue AS DECIMAL(28,4)) AS revenue,
       CAST(CASE WHEN tonnes = 0 THEN 0
                 WHEN r_i IS NULL THEN NULL
                 ELSE CAST(sign(r_i) * sign(tonnes)
                           * ((2 * abs(r_i) + abs(tonnes)) // (2 * abs(tonnes))) AS DECIMAL(38,0))
                      * 0.0001 END AS DECIMAL(38,4)) AS revenue_per_tonne
FROM tt

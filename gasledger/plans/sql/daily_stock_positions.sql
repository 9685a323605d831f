-- End-of-day closing stock and value per key and calendar day through 2025-06-30.
WITH ledger AS (
    SELECT DISTINCT movement_id, company_id, branch_id, coalesce(location_id, 0) AS location_id,
           item_id, qty, amount, CAST(moved_at AS DATE) AS day
    FROM stock_movements
), daily AS (
    SELECT company_id, branch_id, location_id, item_id, day,
           sum(qty) AS dq, sum(amount) AS da
    FROM ledger WHERE day <= DATE '2025-06-30'
    GROUP BY company_id, branch_id, location_id, item_id, day
), firsts AS (
    SELECT company_id, branch_id, location_id, item_id, min(day) AS first_day
    FROM daily GROUP BY company_id, branch_id, location_id, item_id
), grid AS (
    SELECT f.company_id, f.branch_id, f.location_id, f.item_id, CAST(g.d AS DATE) AS day
    FROM firsts f,
         LATERAL (SELECT unnest(generate_series(f.first_day, DATE '2025-06-30', INTERVAL 1 DAY)) AS d) g
)
SELECT g.company_id, g.branch_id, g.location_id, g.item_id, g.day,
       CAST(coalesce(d.dq, 0) AS DECIMAL(28,3)) AS day_qty,
       CAST(coalesce(sum(d.dq) OVER w, 0) AS DECIMAL(28,3)) AS closing_qty,
       CAST(coalesce(sum(d.da) OVER w, 0) AS DECIMAL(28,4)) AS closing_amount
FROM grid g
LEFT JOIN daily d ON d.company_id = g.company_id AND d.branch_id = g.branch_id
     AND d.location_id = g.location_id AND d.item_id = g.item_id AND d.day = g.day
WINDOW w AS (PARTITION BY g.company_id, g.branch_id, g.location_id, g.item_id ORDER BY g.day
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

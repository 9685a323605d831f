-- Month-end installed base, refill target, actual, score and tier per distributor,
-- written with brute-force range joins on the month grid.
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH))
                AS DATE) AS month
), d AS (
    SELECT customer_id, company_id, branch_id FROM distributors
), inv AS (
    SELECT l.customer_id, CAST(l.invoice_date AS DATE) AS day, i.segment1, i.transfer_item_id, l.qty
    FROM invoice_lines l
    JOIN gas_items i ON i.item_id = l.item_id
    JOIN d ON d.customer_id = l.customer_id AND d.company_id = l.company_id
          AND d.branch_id = l.branch_id
    WHERE l.invoice_status <> 'CANCELED' AND i.segment1 IN ('91', '92')
), grid AS (
    SELECT d.customer_id, m.month, CAST(last_day(m.month) AS DATE) AS e FROM d CROSS JOIN months m
), pk AS (
    SELECT g.customer_id, g.month, sum(v.qty) AS pkg
    FROM grid g JOIN inv v ON v.customer_id = g.customer_id AND v.segment1 = '91' AND v.day <= g.e
    GROUP BY g.customer_id, g.month
), rt AS (
    SELECT g.customer_id, g.month, sum(r.received_qty) AS ret
    FROM grid g
    JOIN cylinder_returns r ON r.vendor_id = g.customer_id AND CAST(r.received_at AS DATE) <= g.e
    WHERE EXISTS (SELECT 1 FROM inv v WHERE v.customer_id = g.customer_id AND v.segment1 = '91'
                  AND v.transfer_item_id = r.item_id AND v.day <= g.e)
    GROUP BY g.customer_id, g.month
), act AS (
    SELECT g.customer_id, g.month, sum(v.qty) AS actual
    FROM grid g JOIN inv v ON v.customer_id = g.customer_id AND v.segment1 = '92'
         AND CAST(date_trunc('month', v.day) AS DATE) = g.month
    GROUP BY g.customer_id, g.month
), b AS (
    SELECT g.customer_id, g.month,
           CASE WHEN pk.pkg IS NULL THEN NULL ELSE pk.pkg - coalesce(rt.ret, 0) END AS base,
           act.actual
    FROM grid g
    LEFT JOIN pk ON pk.customer_id = g.customer_id AND pk.month = g.month
    LEFT JOIN rt ON rt.customer_id = g.customer_id AND rt.month = g.month
    LEFT JOIN act ON act.customer_id = g.customer_id AND act.month = g.month
), t AS (
    SELECT *, CAST(base * 1000 AS HUGEINT) AS b_i FROM b
), tt AS (
    -- floor(base / 4.5) = floor(base * 1000 * 2 / 9000)
    SELECT *, CASE WHEN b_i IS NULL THEN NULL
                   WHEN b_i >= 0 THEN (b_i * 2) // 9000
                   ELSE -((-b_i * 2 + 8999) // 9000) END AS target
    FROM t
), s AS (
    SELECT *, CASE WHEN actual IS NULL OR target IS NULL THEN NULL
                   WHEN target = 0 THEN 0.0
                   ELSE CAST(actual AS DOUBLE) / CAST(target AS DOUBLE) * 100.0 END AS score
    FROM tt
)
SELECT customer_id, month, CAST(base AS DECIMAL(28,3)) AS base, CAST(target AS BIGINT) AS target,
       CAST(actual AS DECIMAL(28,3)) AS actual, score,
       CASE WHEN score IS NULL OR target = 0 THEN NULL
            WHEN score >= 90 THEN 'Platinum' WHEN score >= 75 THEN 'Gold'
            WHEN score >= 50 THEN 'Silver' WHEN score >= 25 THEN 'Bronze'
            ELSE 'Non Performer' END AS tier
FROM s

-- Final balances of the streaming maintainer: the same snapshot as applying every
-- valid ledger movement in (posted_at, movement_id) order in one batch.
WITH ledger AS (
    SELECT DISTINCT movement_id, company_id, branch_id, coalesce(location_id, 0) AS location_id,
           item_id, qty, amount, posted_at
    FROM stock_movements
), good AS (
    SELECT * FROM ledger WHERE qty IS NOT NULL AND amount IS NOT NULL
), ord AS (
    SELECT *, sum(qty) OVER w AS cq, sum(amount) OVER w AS ca, row_number() OVER w AS rn
    FROM good
    WINDOW w AS (PARTITION BY company_id, branch_id, location_id, item_id
                 ORDER BY posted_at, movement_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), per_key AS (
    SELECT company_id, branch_id, location_id, item_id,
           sum(qty) AS tq, sum(amount) AS ta, max(CASE WHEN qty >= 0 THEN rn END) AS last_in
    FROM ord
    GROUP BY company_id, branch_id, location_id, item_id
), moved AS (
    SELECT p.*, a.cq AS uq, a.ca AS ua, f.qty AS fq, f.amount AS fa
    FROM per_key p
    LEFT JOIN ord a ON a.company_id = p.company_id AND a.branch_id = p.branch_id
         AND a.location_id = p.location_id AND a.item_id = p.item_id AND a.rn = p.last_in
    LEFT JOIN ord f ON f.company_id = p.company_id AND f.branch_id = p.branch_id
         AND f.location_id = p.location_id AND f.item_id = p.item_id AND f.rn = 1
), opening AS (
    SELECT company_id, branch_id, location_id, item_id, cur_stock, cur_avg_rate, cur_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY company_id, branch_id, location_id, item_id
                                       ORDER BY balance_id DESC) AS r
          FROM stock_balances)
    WHERE r = 1
), both_sides AS (
    SELECT coalesce(o.company_id, m.company_id) AS company_id,
           coalesce(o.branch_id, m.branch_id) AS branch_id,
           CASE WHEN o.company_id IS NOT NULL THEN o.location_id ELSE m.location_id END AS location_id,
           coalesce(o.item_id, m.item_id) AS item_id,
           o.company_id IS NOT NULL AS has_open,
           o.cur_stock, o.cur_avg_rate, o.cur_amount, m.*
           EXCLUDE (company_id, branch_id, location_id, item_id)
    FROM opening o
    FULL JOIN moved m ON o.company_id = m.company_id AND o.branch_id = m.branch_id
         AND o.location_id = m.location_id AND o.item_id = m.item_id
), ints AS (
    SELECT *,
           CAST(((CASE WHEN has_open THEN cur_amount ELSE 0 END) + ua) * 10000 AS HUGEINT) AS rn_i,
           CAST(((CASE WHEN has_open THEN cur_stock ELSE 0 END) + uq) * 1000 AS HUGEINT) AS rd_i,
           CAST(fa * 10000 AS HUGEINT) AS fn_i,
           CAST(fq * 1000 AS HUGEINT) AS fd_i
    FROM both_sides
)
SELECT company_id, branch_id, location_id, item_id,
       CAST(CASE WHEN tq IS NULL THEN cur_stock
                 ELSE (CASE WHEN has_open THEN cur_stock ELSE 0 END) + tq END AS DECIMAL(18,3))
           AS cur_stock,
       CAST(CASE
            WHEN last_in IS NOT NULL THEN
                CASE WHEN rd_i = 0 THEN NULL
                     ELSE CAST(sign(rn_i) * sign(rd_i)
                               * ((2 * abs(rn_i) * 1000000000 + abs(rd_i)) // (2 * abs(rd_i)))
                               AS DECIMAL(38,0)) * 0.0000000001 END
            WHEN has_open THEN CAST(cur_avg_rate AS DECIMAL(28,10))
            ELSE CASE WHEN fd_i = 0 THEN NULL
                      ELSE CAST(sign(fn_i) * sign(fd_i)
                                * ((2 * abs(fn_i) * 1000000000 + abs(fd_i)) // (2 * abs(fd_i)))
                                AS DECIMAL(38,0)) * 0.0000000001 END
            END AS DECIMAL(28,10)) AS cur_avg_rate,
       CAST(CASE WHEN ta IS NULL THEN cur_amount
                 ELSE (CASE WHEN has_open THEN cur_amount ELSE 0 END) + ta END AS DECIMAL(18,4))
           AS cur_amount
FROM ints

-- Stock, value and 4-place average rate per stock key over the de-duplicated ledger.
-- The rate is rounded half away from zero with integer arithmetic.
WITH ledger AS (
    SELECT DISTINCT movement_id, company_id, branch_id, coalesce(location_id, 0) AS location_id,
           item_id, qty, amount
    FROM stock_movements
), sums AS (
    SELECT company_id, branch_id, location_id, item_id,
           sum(qty) AS stock, sum(amount) AS amount
    FROM ledger
    GROUP BY company_id, branch_id, location_id, item_id
), ints AS (
    SELECT *, CAST(amount * 10000 AS HUGEINT) AS a_i, CAST(stock * 1000 AS HUGEINT) AS s_i
    FROM sums
)
SELECT company_id, branch_id, location_id, item_id,
       CAST(stock AS DECIMAL(28,3)) AS stock,
       CAST(amount AS DECIMAL(28,4)) AS amount,
       CAST(CASE WHEN s_i IS NULL OR s_i = 0 OR a_i IS NULL THEN NULL
                 ELSE CAST(sign(a_i) * sign(s_i)
                           * ((2 * abs(a_i) * 1000 + abs(s_i)) // (2 * abs(s_i))) AS DECIMAL(38,0))
                      * 0.0001
            END AS DECIMAL(18,4)) AS rate
FROM ints

-- Balances rebuilt from the ledger, with the action taken per key and a drift flag.
WITH ledger AS (
    SELECT DISTINCT movement_id, company_id, branch_id, coalesce(location_id, 0) AS location_id,
           item_id, qty, amount
    FROM stock_movements
), sums AS (
    SELECT company_id, branch_id, location_id, item_id, sum(qty) AS stock, sum(amount) AS amount
    FROM ledger GROUP BY company_id, branch_id, location_id, item_id
), valued AS (
    SELECT *, CAST(amount * 10000 AS HUGEINT) AS a_i, CAST(stock * 1000 AS HUGEINT) AS s_i
    FROM sums
), lv AS (
    SELECT company_id, branch_id, location_id, item_id, stock, amount,
           CASE WHEN s_i IS NULL OR s_i = 0 OR a_i IS NULL THEN NULL
                ELSE CAST(sign(a_i) * sign(s_i)
                          * ((2 * abs(a_i) * 1000 + abs(s_i)) // (2 * abs(s_i))) AS DECIMAL(38,0))
                     * 0.0001 END AS rate
    FROM valued
), cache AS (
    SELECT company_id, branch_id, location_id, item_id, cur_stock, cur_avg_rate, cur_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY company_id, branch_id, location_id, item_id
                                       ORDER BY balance_id DESC) AS r
          FROM stock_balances)
    WHERE r = 1
), both_sides AS (
    SELECT CASE WHEN c.company_id IS NOT NULL THEN c.company_id ELSE l.company_id END AS company_id,
           CASE WHEN c.company_id IS NOT NULL THEN c.branch_id ELSE l.branch_id END AS branch_id,
           CASE WHEN c.company_id IS NOT NULL THEN c.location_id ELSE l.location_id END AS location_id,
           CASE WHEN c.company_id IS NOT NULL THEN c.item_id ELSE l.item_id END AS item_id,
           c.company_id IS NOT NULL AS in_cache, l.company_id IS NOT NULL AS in_ledger,
           c.cur_stock, c.cur_avg_rate, c.cur_amount, l.stock, l.amount, l.rate
    FROM cache c
    FULL JOIN lv l ON c.company_id = l.company_id AND c.branch_id = l.branch_id
         AND c.location_id = l.location_id AND c.item_id = l.item_id
)
SELECT company_id, branch_id, location_id, item_id,
       CAST(CASE WHEN in_ledger THEN stock WHEN cur_stock <> 0 THEN 0 ELSE cur_stock END
            AS DECIMAL(28,3)) AS cur_stock,
       CASE WHEN in_ledger THEN CAST(rate AS DECIMAL(28,10)) ELSE CAST(cur_avg_rate AS DECIMAL(28,10)) END
           AS cur_avg_rate,
       CAST(CASE WHEN in_ledger THEN amount WHEN cur_stock <> 0 THEN 0 ELSE cur_amount END
            AS DECIMAL(28,4)) AS cur_amount,
       CASE WHEN in_cache AND in_ledger THEN 'UPDATED'
            WHEN in_ledger THEN 'INSERTED'
            WHEN cur_stock <> 0 THEN 'ZEROED'
            ELSE 'UNCHANGED' END AS action,
       coalesce(in_cache AND cur_stock <> 0
                AND (NOT in_ledger OR cur_stock IS DISTINCT FROM stock), false) AS drifted
FROM both_sides

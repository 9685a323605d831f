-- Issues (SIN, qty < 0) mirrored as incoming movements at the transfer location,
-- valued at the issue's 4-place rate.
WITH ledger AS (
    SELECT DISTINCT movement_id, company_id, branch_id, coalesce(location_id, 0) AS location_id,
           item_id, qty, amount, doc_type
    FROM stock_movements
), issues AS (
    SELECT l.*, coalesce(s.transfer_location_id, 0) AS to_location,
           CAST(l.amount * 10000 AS HUGEINT) AS a_i, CAST(l.qty * 1000 AS HUGEINT) AS q_i
    FROM ledger l
    LEFT JOIN stores s ON s.location_id = l.location_id
    WHERE l.doc_type = 'SIN' AND l.qty < 0
), rated AS (
    SELECT *, CASE WHEN a_i IS NULL THEN NULL
                   ELSE CAST(sign(a_i) * sign(q_i)
                             * ((2 * abs(a_i) * 1000 + abs(q_i)) // (2 * abs(q_i))) AS DECIMAL(38,0))
                        * 0.0001 END AS issue_rate
    FROM issues
)
SELECT movement_id, company_id, branch_id, CAST(to_location AS BIGINT) AS location_id, item_id,
       CAST(-qty AS DECIMAL(18,3)) AS qty,
       CAST(round(-qty * issue_rate, 4) AS DECIMAL(18,4)) AS amount
FROM rated

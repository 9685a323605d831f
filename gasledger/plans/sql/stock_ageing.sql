-- Stock on hand matched with the newest incoming movements, one by one.
WITH ledger AS (
    SELECT DISTINCT movement_id, company_id, branch_id, coalesce(location_id, 0) AS location_id, item_id,
           coalesce(qty, 0) AS qty, moved_at
    FROM stock_movements WHERE CAST(moved_at AS DATE) <= DATE '2025-06-30'),
held AS (SELECT company_id, branch_id, location_id, item_id, sum(qty) AS on_hand
         FROM ledger GROUP BY ALL HAVING sum(qty) > 0),
newest AS (
    SELECT *, date_diff('day', CAST(moved_at AS DATE), DATE '2025-06-30') AS age,
           least(qty, on_hand - (sum(qty) OVER (PARTITION BY company_id, branch_id, location_id, item_id
                                                ORDER BY moved_at DESC, movement_id) - qty)) AS counted
    FROM ledger JOIN held USING (company_id, branch_id, location_id, item_id) WHERE qty > 0)
SELECT company_id, branch_id, location_id, item_id, any_value(on_hand) AS on_hand,
       coalesce(sum(counted) FILTER (age <= 30), 0) AS qty_0_30,
       coalesce(sum(counted) FILTER (age BETWEEN 31 AND 90), 0) AS qty_31_90,
       coalesce(sum(counted) FILTER (age BETWEEN 91 AND 180), 0) AS qty_91_180,
       coalesce(sum(counted) FILTER (age > 180), 0) AS qty_over_180, CAST(min(moved_at) AS DATE) AS oldest_day
FROM newest WHERE counted > 0 GROUP BY company_id, branch_id, location_id, item_id

-- Every ledger movement with its cached balance and item attributes attached.
WITH ledger AS (
    SELECT DISTINCT movement_id, company_id, branch_id, coalesce(location_id, 0) AS location_id,
           item_id
    FROM stock_movements
), cache AS (
    SELECT company_id, branch_id, location_id, item_id, cur_stock, cur_avg_rate
    FROM (SELECT *, row_number() OVER (PARTITION BY company_id, branch_id, location_id, item_id
                                       ORDER BY balance_id DESC) AS r
          FROM stock_balances)
    WHERE r = 1
)
SELECT l.movement_id, l.company_id, l.branch_id, l.location_id, l.item_id,
       c.cur_stock AS cached_stock, c.cur_avg_rate AS cached_rate,
       i.wip_item, i.transfer_item_id
FROM ledger l
LEFT JOIN cache c ON c.company_id = l.company_id AND c.branch_id = l.branch_id
     AND c.location_id = l.location_id AND c.item_id = l.item_id
LEFT JOIN gas_items i ON i.item_id = l.item_id

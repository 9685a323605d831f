-- Finished production of items sold as cylinders, refills or bulk gas.
SELECT DISTINCT movement_id, company_id, branch_id, coalesce(location_id, 0) AS location_id, doc_id AS refill_no,
       CAST(moved_at AS DATE) AS production_date, CAST(date_trunc('month', moved_at) AS DATE) AS month,
       item_id, item_code, CASE WHEN uom = 'PCS' THEN qty ELSE 0 END AS qty_pcs,
       coalesce(qty * kg_per_unit, 0) AS qty_kgs
FROM stock_movements JOIN gas_items USING (item_id)
WHERE doc_type = 'WIP' AND qty > 0 AND segment1 IN ('91', '92', '93')

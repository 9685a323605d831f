-- Mart rows loaded from posted invoice lines into an empty mart.
SELECT l.invoice_item_id, l.company_id, l.branch_id, l.customer_id, l.invoice_no, l.invoice_date,
       CAST(date_trunc('month', l.invoice_date) AS DATE) AS month, i.item_code,
       CAST(CASE WHEN i.uom = 'PCS' THEN l.qty ELSE 0 END AS DECIMAL(18,3)) AS qty_pcs,
       CAST(l.qty * coalesce(i.kg_per_unit, 0) AS DECIMAL(28,6)) AS qty_kgs,
       l.amount
FROM invoice_lines l
LEFT JOIN gas_items i ON i.item_id = l.item_id
WHERE l.invoice_status = 'POSTED'

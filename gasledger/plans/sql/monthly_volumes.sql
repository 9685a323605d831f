-- Bulk kg and cylinder pieces per tenant and month, plus all-tenant bulk rows.
WITH mart AS (
    SELECT l.company_id, l.branch_id, CAST(date_trunc('month', l.invoice_date) AS DATE) AS month,
           i.segment1, l.qty, l.qty * coalesce(i.kg_per_unit, 0) AS kgs
    FROM invoice_lines l LEFT JOIN gas_items i ON i.item_id = l.item_id
    WHERE l.invoice_status = 'POSTED'
)
SELECT company_id, branch_id, month,
       CAST(sum(CASE WHEN segment1 = '93' THEN kgs ELSE 0 END) AS DECIMAL(38,6)) AS bulk_kgs,
       CAST(sum(CASE WHEN segment1 IN ('91', '92') THEN qty ELSE 0 END) AS DECIMAL(28,3))
           AS cylinder_pcs
FROM mart GROUP BY company_id, branch_id, month
UNION ALL
SELECT NULL, NULL, month,
       CAST(sum(CASE WHEN segment1 = '93' THEN kgs ELSE 0 END) AS DECIMAL(38,6)),
       CAST(NULL AS DECIMAL(28,3))
FROM mart GROUP BY month

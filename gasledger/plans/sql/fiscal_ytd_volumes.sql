-- Volumes from 2024-07-01 through 2025-03-31 per tenant known to distributors or the mart.
WITH mart AS (
    SELECT l.company_id, l.branch_id, CAST(l.invoice_date AS DATE) AS d,
           i.segment1, l.qty, l.qty * coalesce(i.kg_per_unit, 0) AS kgs
    FROM invoice_lines l LEFT JOIN gas_items i ON i.item_id = l.item_id
    WHERE l.invoice_status = 'POSTED'
), tenants AS (
    SELECT company_id, branch_id FROM distributors
    UNION
    SELECT company_id, branch_id FROM mart
), sums AS (
    SELECT company_id, branch_id,
           sum(CASE WHEN segment1 = '93' THEN kgs ELSE 0 END) AS bulk_kgs,
           sum(CASE WHEN segment1 IN ('91', '92') THEN qty ELSE 0 END) AS cylinder_pcs
    FROM mart WHERE d BETWEEN DATE '2024-07-01' AND DATE '2025-03-31'
    GROUP BY company_id, branch_id
)
SELECT t.company_id, t.branch_id,
       CAST(coalesce(s.bulk_kgs, 0) AS DECIMAL(38,6)) AS bulk_kgs,
       CAST(coalesce(s.cylinder_pcs, 0) AS DECIMAL(28,3)) AS cylinder_pcs
FROM tenants t
LEFT JOIN sums s ON s.company_id IS NOT DISTINCT FROM t.company_id
     AND s.branch_id IS NOT DISTINCT FROM t.branch_id

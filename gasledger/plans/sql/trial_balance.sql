WITH posted AS (
    SELECT company_id, branch_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           coalesce(g.segment1, 'none') AS segment, CAST(i.item_id AS VARCHAR) AS item,
           coalesce(amount, 0) AS net, coalesce(st_amount, 0) AS vat, coalesce(security_amount, 0) AS deposit
    FROM invoice_lines i LEFT JOIN gas_items g ON g.item_id = i.item_id
    WHERE invoice_status = 'POSTED' AND invoice_date >= '2024-07-01' AND invoice_date < '2025-07-01'
), legs AS (
    SELECT *, 'REVENUE' AS account, 0 AS debit, net AS credit FROM posted
    UNION ALL SELECT *, 'VAT', 0, vat FROM posted
    UNION ALL SELECT *, 'DEPOSIT', 0, deposit FROM posted
    UNION ALL SELECT *, 'RECEIVABLE', net + vat + deposit, 0 FROM posted
), paths AS (
    SELECT company_id, branch_id, month, account AS path, 1 AS account_level, debit, credit FROM legs
    UNION ALL SELECT company_id, branch_id, month, account || '/' || segment, 2, debit, credit FROM legs
    UNION ALL SELECT company_id, branch_id, month, account || '/' || segment || '/' || item, 3, debit, credit FROM legs
), months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2024-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) s(m)
)
SELECT p.company_id, p.branch_id, p.path, m.month, p.account_level,
       coalesce(sum(p.debit) FILTER (p.month = m.month), 0) AS debit,
       coalesce(sum(p.credit) FILTER (p.month = m.month), 0) AS credit,
       coalesce(sum(p.debit - p.credit) FILTER (p.month <= m.month), 0) AS balance
FROM paths p CROSS JOIN months m
GROUP BY ALL

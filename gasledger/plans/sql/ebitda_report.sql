WITH amounts AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, amount
    FROM invoice_lines WHERE invoice_status = 'POSTED'
    UNION ALL
    SELECT CAST(date_trunc('month', moved_at) AS DATE), amount
    FROM (SELECT DISTINCT ON (movement_id) * FROM stock_movements) WHERE doc_type IN ('DC', 'ADJ')
), sold AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           sum(CAST(qty * coalesce(kg_per_unit, 0) AS DECIMAL(38,6))) AS kg
    FROM invoice_lines LEFT JOIN gas_items USING (item_id) WHERE invoice_status = 'POSTED' GROUP BY 1
), months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2024-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) s(m)
), profit AS (
    SELECT month, coalesce((SELECT sum(amount) FROM amounts a WHERE a.month = m.month), 0) AS ebitda,
           coalesce((SELECT sum(amount) FROM amounts a WHERE a.month = m.month - INTERVAL 1 YEAR), 0) AS prior_ebitda,
           coalesce((SELECT kg FROM sold s WHERE s.month = m.month), 0) AS kg
    FROM months m
)
SELECT month, ebitda, prior_ebitda, CAST(round(kg / 1000, 6) AS DECIMAL(38,6)) AS tonnes,
       CAST(round(ebitda * 1000 / nullif(kg, 0), 4) AS DECIMAL(38,4)) AS ebitda_per_tonne,
       CAST(round(ebitda / 120, 4) AS DECIMAL(38,4)) AS ebitda_usd
FROM profit

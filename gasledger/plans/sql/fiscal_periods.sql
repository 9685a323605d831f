-- Month and July-June fiscal-year bounds per invoice line.
WITH d AS (
    SELECT invoice_item_id, CAST(invoice_date AS DATE) AS d FROM invoice_lines
), fy AS (
    SELECT *, CAST(year(d) + CASE WHEN month(d) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year
    FROM d
)
SELECT invoice_item_id,
       CAST(date_trunc('month', d) AS DATE) AS month_start,
       CAST(last_day(d) AS DATE) AS month_end,
       fiscal_year,
       make_date(fiscal_year - 1, 7, 1) AS fy_start,
       make_date(fiscal_year, 6, 30) AS fy_end,
       CAST(make_date(fiscal_year - 1, 7, 1) - INTERVAL 1 DAY AS DATE) AS prev_fy_end
FROM fy

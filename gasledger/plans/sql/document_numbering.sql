-- New invoices numbered per tenant after the tenant's highest existing invoice number.
WITH inv AS (
    SELECT sales_invoice_id, min(invoice_date) AS invoice_date,
           arg_min(company_id, invoice_date) AS company_id,
           arg_min(branch_id, invoice_date) AS branch_id,
           arg_min(invoice_status, invoice_date) AS invoice_status,
           max(invoice_no) AS invoice_no
    FROM invoice_lines GROUP BY sales_invoice_id
), base AS (
    SELECT company_id, branch_id, max(invoice_no) AS mx
    FROM inv WHERE invoice_status <> 'CREATED' GROUP BY company_id, branch_id
)
SELECT n.sales_invoice_id, n.company_id, n.branch_id,
       CAST(coalesce(b.mx, 0) + row_number() OVER (PARTITION BY n.company_id, n.branch_id
                                                  ORDER BY n.invoice_date, n.sales_invoice_id)
            AS BIGINT) AS new_invoice_no
FROM inv n
LEFT JOIN base b ON b.company_id = n.company_id AND b.branch_id = n.branch_id
WHERE n.invoice_status = 'CREATED'

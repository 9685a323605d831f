-- Lines and shipments of each purchase order, unnested and summed.
WITH l AS (SELECT po_id, count(*) AS n, sum(coalesce(x.qty, 0) * coalesce(x.rate, 0)) AS v
           FROM (SELECT po_id, unnest(lines) AS x FROM purchase_orders) GROUP BY po_id),
s AS (SELECT po_id, sum(coalesce(x.ship_qty, 0)) AS q, sum(coalesce(x.received_qty, 0)) AS r,
             min(x.ship_date) FILTER (coalesce(x.ship_qty, 0) > coalesce(x.received_qty, 0)) AS due
      FROM (SELECT po_id, unnest(shipments) AS x FROM purchase_orders) GROUP BY po_id)
SELECT po_id, company_id, branch_id, vendor_id, coalesce(n, 0) AS line_count,
       coalesce(round(v, 4), 0) AS order_value, coalesce(q, 0) AS scheduled_qty, coalesce(r, 0) AS received_qty,
       due AS next_ship_date,
       CASE WHEN po_status = 'APPROVED' AND q <= r THEN 'CLOSED' ELSE po_status END AS new_status
FROM purchase_orders LEFT JOIN l USING (po_id) LEFT JOIN s USING (po_id)

-- Store name, type and date-bypass flag ('N' when missing) per delivery line.
SELECT d.challan_item_id, d.company_id, d.branch_id, s.location_name AS store_name,
       s.store_type, coalesce(s.dc_date_bypass, 'N') AS dc_date_bypass
FROM delivery_lines d LEFT JOIN stores s ON s.location_id = d.location_id

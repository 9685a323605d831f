-- Transport cost per delivery from the newest approved tariff of each store, customer and item.
WITH tariff AS (
    SELECT location_id, customer_id, item_id, rate AS tariff_rate FROM transport_tariffs
    WHERE header_status = 'APPROVED' AND line_status = 'APPROVED'
    QUALIFY row_number() OVER (PARTITION BY location_id, customer_id, item_id
                               ORDER BY tariff_id DESC, tariff_line_id DESC) = 1)
SELECT challan_id, sum(qty) AS qty, coalesce(round(sum(qty * tariff_rate), 4), 0) AS transport_cost,
       count(*) FILTER (tariff_rate IS NULL) AS uncovered_lines
FROM delivery_lines LEFT JOIN tariff USING (location_id, customer_id, item_id)
WHERE delivery_status <> 'CANCELED' GROUP BY challan_id

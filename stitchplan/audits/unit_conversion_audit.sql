-- Scheduled supply as it is counted, and as it would be in stock units.
SELECT raw_material_id, conversion_factor, count(*) AS delivery_count,
       sum(p.delivery)::DECIMAL(28, 4) AS counted,
       sum(round(p.delivery::DECIMAL(19, 4) * conversion_factor, 4))::DECIMAL(28, 4)
           AS in_stock_units,
       (in_stock_units - counted)::DECIMAL(28, 4) AS understated
FROM po_schedule_projection p
JOIN purchase_order_extract USING (raw_material_id, row_no)
WHERE action = 'kept' AND p.status <> 'Complete' AND conversion_factor <> 1
GROUP BY raw_material_id, conversion_factor

-- Non-empty fabric and trim bins; equal ones make one row.
SELECT min(s.stock_location_id) AS stock_row_id, w.warehouse_name AS warehouse,
       m.part_number, m.component_name, m.category, m.sub_category,
       s.stock_on_hand AS on_hand, s.stock_ordered AS ordered,
       s.stock_inspect AS inspect, s.stock_rejected AS rejected,
       0::DECIMAL(18, 4) AS assigned, c.allocated, c.forecast, s.raw_material_id, w.warehouse_id
FROM stock_locations s
JOIN planned_materials m USING (raw_material_id)
JOIN stock_commitments c USING (stock_location_id)
LEFT JOIN warehouses w ON w.warehouse_id = s.stock_warehouse_id
WHERE on_hand + ordered + inspect + rejected > 0
GROUP BY ALL

-- On-order counters against open purchases, where they differ.
WITH sides (raw_material_id, warehouse_id, counted, purchased) AS (
    SELECT raw_material_id, stock_warehouse_id, coalesce(stock_ordered, 0), 0
    FROM stock_locations
    JOIN planned_materials USING (raw_material_id)
    UNION ALL
    SELECT raw_material_id, stock_warehouse_id, 0,
           round((quantity_ordered - quantity_received)::DECIMAL(19, 4) * conversion_factor, 4)
    FROM purchase_details
    JOIN purchase_orders USING (purchase_id)
    JOIN code_names ON code_id = status_id
    JOIN planned_materials USING (raw_material_id)
    WHERE code_name = 'Issued' AND quantity_ordered > quantity_received
)
SELECT raw_material_id, warehouse_id, sum(counted)::DECIMAL(28, 4) AS on_counter,
       sum(purchased)::DECIMAL(28, 4) AS on_orders,
       (on_counter - on_orders)::DECIMAL(28, 4) AS difference
FROM sides
GROUP BY raw_material_id, warehouse_id
HAVING difference <> 0

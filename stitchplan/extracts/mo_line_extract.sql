-- The distinct fabric and trim lines of active manufacture orders.
WITH lines AS (
    SELECT DISTINCT a.manufacture_id, a.raw_material_id, a.quantity_required AS required,
           coalesce(a.quantity_adjust, 0) AS adjust, coalesce(a.quantity_withdrawn, 0) AS withdrawn,
           w.warehouse_id, w.warehouse_name
    FROM raw_allocations a
    JOIN manufacture_orders o USING (manufacture_id)
    LEFT JOIN warehouses w
        ON w.warehouse_id = if(a.use_trim_warehouse = 0, o.stock_warehouse_id, o.trim_warehouse_id)
    WHERE required > 0 AND o.status_id NOT IN (20, 90, 95) AND o.mfg_order_type_id <> 820
)
SELECT l.manufacture_id AS serial_number, l.raw_material_id,
       row_number() OVER (
           PARTITION BY l.manufacture_id, l.raw_material_id
           ORDER BY required, adjust, withdrawn, l.warehouse_id NULLS LAST
       )::INTEGER AS line_no,
       state.code_name AS status_name_mo, o.manufacture_number AS mo, o.cut_number,
       plant.warehouse_name AS good_warehouse, l.warehouse_name AS warehouse,
       l.warehouse_id AS stock_warehouse_id, o.material_date AS prd, o.quantity_ordered AS make,
       m.part_number, m.component_name, m.category, m.sub_category, required, adjust, withdrawn,
       (required + adjust - withdrawn)::DECIMAL(18, 4) AS pending,
       ['Overconsumption', 'Complete', 'Pending'][sign(pending) + 2] AS status,
       coalesce(buyer.company_number, 'Dummies') AS customer, kind.code_name AS type_mo
FROM lines l
JOIN manufacture_orders o USING (manufacture_id)
JOIN planned_materials m USING (raw_material_id)
LEFT JOIN code_names state ON state.code_id = o.status_id
LEFT JOIN code_names kind ON kind.code_id = o.mfg_order_type_id
LEFT JOIN warehouses plant ON plant.warehouse_id = o.warehouse_id
LEFT JOIN addresses buyer ON buyer.address_id = o.customer_id

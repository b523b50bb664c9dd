-- The first outcome that applies to each order line and each bin.
WITH lines AS (
    SELECT CASE WHEN o.manufacture_id IS NULL THEN 'unknown_order'
                WHEN coalesce(o.mfg_order_type_id, 820) = 820 THEN 'order_type'
                WHEN o.status_id IN (20, 90, 95) THEN 'order_status'
                WHEN m.category IS NULL THEN 'category'
                WHEN quantity_required <= 0 THEN 'not_required' END AS fault,
           row_number() OVER (
               PARTITION BY a.manufacture_id, raw_material_id, quantity_required, w.warehouse_id,
                            coalesce(quantity_adjust, 0), coalesce(quantity_withdrawn, 0)
           ) AS copy_no,
           quantity_required + coalesce(quantity_adjust, 0) - coalesce(quantity_withdrawn, 0)
               AS amount
    FROM raw_allocations a
    LEFT JOIN manufacture_orders o ON o.manufacture_id = a.manufacture_id
    LEFT JOIN planned_materials m USING (raw_material_id)
    LEFT JOIN warehouses w
        ON w.warehouse_id = if(use_trim_warehouse = 0, stock_warehouse_id, trim_warehouse_id)
),
bins AS (
    SELECT CASE WHEN m.category IS NULL THEN 'category'
                WHEN stock_on_hand + stock_ordered + stock_inspect + stock_rejected IS NULL
                    THEN 'null_counter'
                WHEN stock_on_hand + stock_ordered + stock_inspect + stock_rejected <= 0
                    THEN 'empty' END AS fault,
           if(stock_location_id IN (SELECT stock_row_id FROM inventory_extract), 1, 2) AS copy_no,
           coalesce(stock_on_hand, 0) AS amount
    FROM stock_locations
    LEFT JOIN planned_materials m USING (raw_material_id)
)
SELECT source_table, coalesce(fault, if(copy_no = 1, 'kept', 'merged')) AS outcome,
       count(*) AS row_count, sum(amount)::DECIMAL(28, 4) AS quantity
FROM (
    SELECT 'raw_allocations' AS source_table, * FROM lines
    UNION ALL
    SELECT 'stock_locations', * FROM bins
)
GROUP BY source_table, outcome

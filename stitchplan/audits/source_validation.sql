-- Rows checked and failed for each rule.
WITH verdicts (rule, failed) AS (
    SELECT 'allocation_order',
           manufacture_id NOT IN (SELECT manufacture_id FROM manufacture_orders)
    FROM raw_allocations
    UNION ALL
    SELECT 'allocation_material', raw_material_id NOT IN (SELECT raw_material_id FROM raw_materials)
    FROM raw_allocations
    UNION ALL
    SELECT 'stock_material', raw_material_id NOT IN (SELECT raw_material_id FROM raw_materials)
    FROM stock_locations
    UNION ALL
    SELECT 'material_component', component_id NOT IN (SELECT component_id FROM component_library)
    FROM raw_materials
    UNION ALL
    SELECT 'detail_order', purchase_id NOT IN (SELECT purchase_id FROM purchase_orders)
    FROM purchase_details
    UNION ALL
    SELECT 'delivery_order', purchase_id NOT IN (SELECT purchase_id FROM purchase_orders)
    FROM po_deliveries
    UNION ALL
    SELECT 'delivery_link', NOT EXISTS (
        SELECT 1 FROM po_deliveries h JOIN purchase_details d USING (purchase_id)
        WHERE h.po_delivery_id = q.po_delivery_id AND d.purchase_detail_id = q.purchase_detail_id
    )
    FROM po_delivery_details q
    UNION ALL
    SELECT 'stock_counters', (
        stock_on_hand >= 0 AND stock_ordered >= 0 AND stock_inspect >= 0 AND stock_rejected >= 0
    ) IS NOT TRUE
    FROM stock_locations
    UNION ALL
    SELECT 'schedule_before_order', (schedule_date::DATE < order_date::DATE) IS TRUE
    FROM purchase_orders
),
rules AS (
    SELECT unnest([
        'allocation_order', 'allocation_material', 'stock_material', 'material_component',
        'detail_order', 'delivery_order', 'delivery_link', 'stock_counters', 'schedule_before_order'
    ]) AS rule
)
SELECT rule, count(v.failed) AS checked, count(*) FILTER (v.failed) AS failed
FROM rules
LEFT JOIN verdicts v USING (rule)
GROUP BY rule

-- The delivery states with their order, line and material, numbered per material.
SELECT d.raw_material_id,
       row_number() OVER (
           PARTITION BY d.raw_material_id
           ORDER BY o.order_date, buyer.company_number NULLS FIRST, o.po_number, d.item_number,
                    d.purchase_detail_id, s.po_delivery_id NULLS FIRST, s.scheduled
       ) AS row_no,
       d.purchase_detail_id, s.po_delivery_id, buyer.company_number AS agent, o.po_number AS po,
       kind.code_name AS purchase_type_name, client.company_number AS customer,
       seller.company_number AS vendor, w.warehouse_name AS warehouse,
       o.stock_warehouse_id AS warehouse_id, 'Issued' AS po_status, o.order_date,
       o.schedule_date AS eta_po, o.sub_total, d.item_number AS item,
       m.component_name, m.category, m.sub_category, m.part_number,
       d.quantity_ordered AS ordered, d.quantity_received AS received,
       d.quantity_rejected AS rejected, (ordered - received)::DECIMAL(18, 4) AS open_quantity,
       d.unit_price, coalesce(s.scheduled_date, o.schedule_date) AS eta, s.status, s.delivery,
       m.conversion_factor
FROM po_delivery_states s
JOIN purchase_details d USING (purchase_detail_id)
JOIN purchase_orders o USING (purchase_id)
JOIN planned_materials m USING (raw_material_id)
LEFT JOIN addresses buyer ON buyer.address_id = o.purchase_agent_id
LEFT JOIN addresses client ON client.address_id = o.customer_id
LEFT JOIN addresses seller ON seller.address_id = o.vendor_id
LEFT JOIN code_names kind ON kind.code_id = o.purchase_type_id
LEFT JOIN warehouses w ON w.warehouse_id = o.stock_warehouse_id

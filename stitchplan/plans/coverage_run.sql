-- The line-level detail of a run.
SELECT serial_number, customer, status_name_mo, type_mo, mo, cut_number, good_warehouse, warehouse,
       prd, make, preferent_vendor, part_number, component_name, category, sub_category,
       required, adjust, withdrawn, c.pending, l.pending AS pending_static, inspect,
       c.status, status_pn, eta, po, unit_cost, vendor, purchase_agent, stock_warehouse_po,
       NULL::VARCHAR AS purchase_type_name, wh, delivery_balance, log, raw_material_id, line_no
FROM mo_line_extract l
JOIN coverage_status c USING (serial_number, raw_material_id, line_no)
JOIN coverage_sources USING (serial_number, raw_material_id, line_no)
JOIN coverage_log USING (serial_number, raw_material_id, line_no)

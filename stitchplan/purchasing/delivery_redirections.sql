-- Purchase draws that cross warehouses, by delivery and consuming warehouse.
SELECT raw_material_id, supply_no, s.po, s.eta, s.warehouse AS bound_for, l.warehouse AS needed_at,
       sum(d.quantity)::DECIMAL(28, 4) AS quantity, count(DISTINCT serial_number) AS order_count,
       min(l.prd) AS needed_by
FROM allocation_ledger d
JOIN mo_line_extract l USING (serial_number, raw_material_id, line_no)
JOIN open_supply s USING (raw_material_id, supply_no)
WHERE l.warehouse <> s.warehouse OR l.warehouse IS NOT NULL AND s.warehouse IS NULL
GROUP BY ALL

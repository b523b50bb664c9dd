-- Purchase draws by vendor and customer.
SELECT s.vendor, l.customer, count(DISTINCT serial_number) AS order_count,
       sum(d.quantity)::DECIMAL(28, 4) AS quantity,
       sum(if(l.prd < d.eta, d.quantity, 0))::DECIMAL(28, 4) AS late_quantity,
       sum(if(s.projected, d.quantity, 0))::DECIMAL(28, 4) AS projected_quantity,
       sum(d.quantity::DECIMAL(19, 4) * coalesce(s.unit_price, 0)) AS amount
FROM allocation_ledger d
JOIN mo_line_extract l USING (serial_number, raw_material_id, line_no)
JOIN open_supply s USING (raw_material_id, supply_no)
GROUP BY s.vendor, l.customer

-- Transfer draws by material and pair of warehouses.
SELECT d.raw_material_id, i.warehouse_id AS from_warehouse_id,
       l.stock_warehouse_id AS to_warehouse_id, sum(d.quantity)::DECIMAL(28, 4) AS quantity,
       sum(if(tier = 'transfer_inspect', d.quantity, 0))::DECIMAL(28, 4) AS inspect_quantity,
       count(DISTINCT serial_number) AS order_count, min(prd) AS needed_by
FROM allocation_ledger d
JOIN mo_line_extract l USING (serial_number, raw_material_id, line_no)
JOIN inventory_extract i USING (stock_row_id)
WHERE tier LIKE 'transfer%'
GROUP BY ALL

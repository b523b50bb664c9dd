-- The positive draws, numbered within each line.
SELECT serial_number, d.raw_material_id, line_no,
       row_number() OVER (
           PARTITION BY serial_number, d.raw_material_id, line_no ORDER BY step
       )::INTEGER AS step_no,
       tier, stock_row_id, supply_no, coalesce(s.po, i.warehouse) AS source, s.eta,
       quantity::DECIMAL(18, 4) AS quantity
FROM allocation_steps d
LEFT JOIN open_supply s USING (raw_material_id, supply_no)
LEFT JOIN inventory_extract i USING (stock_row_id)
WHERE quantity > 0

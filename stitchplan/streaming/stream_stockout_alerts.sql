-- Each material's first line beyond its stock once all lines have arrived.
SELECT raw_material_id, first(serial_number ORDER BY demand_before) AS serial_number,
       first(prd ORDER BY demand_before) AS prd, count(*) AS short_lines,
       sum(residual)::DECIMAL(28, 4) AS deficit
FROM stock_cover
JOIN mo_line_extract USING (serial_number, raw_material_id, line_no)
WHERE residual > 0
GROUP BY raw_material_id

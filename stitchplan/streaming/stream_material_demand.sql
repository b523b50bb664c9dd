-- Open demand per material and warehouse once all lines have arrived.
SELECT raw_material_id, stock_warehouse_id, count(*) AS line_count,
       sum(pending)::DECIMAL(28, 4) AS pending, min(prd) AS first_prd
FROM mo_line_extract
WHERE pending > 0
GROUP BY raw_material_id, stock_warehouse_id

-- The materials on at least 0.2 percent of all order lines.
SELECT raw_material_id, count(*) AS line_count,
       (SELECT count(*) FROM raw_allocations) AS total_lines
FROM raw_allocations
GROUP BY raw_material_id
HAVING count(*) * 500 >= (SELECT count(*) FROM raw_allocations)

-- Fabric and trim materials with their catalog names.
SELECT m.raw_material_id, m.part_number, c.component_name, c.sub_category_id,
       category.code_name AS category, sub.code_name AS sub_category,
       CAST(CASE WHEN c.conversion_factor <> 0 THEN c.conversion_factor ELSE 1 END
            AS DECIMAL(18, 4)) AS conversion_factor
FROM raw_materials m
JOIN component_library c USING (component_id)
JOIN code_names category ON category.code_id = c.component_category_id
LEFT JOIN code_names sub ON sub.code_id = c.sub_category_id
WHERE category.code_name IN ('Fabric', 'Trim')

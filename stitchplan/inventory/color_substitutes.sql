-- For each short material, the three other colors of its component with the most to spare.
WITH colored AS (SELECT * FROM material_balance JOIN raw_materials USING (raw_material_id))
SELECT short.raw_material_id,
       row_number() OVER (
           PARTITION BY short.raw_material_id
           ORDER BY other.stock - other.demand DESC, other.raw_material_id
       )::INTEGER AS place,
       other.raw_material_id AS substitute_id, short.shortage,
       (other.stock - other.demand)::DECIMAL(28, 4) AS spare,
       least(short.shortage, spare) AS coverable
FROM colored short
JOIN colored other USING (component_id)
WHERE short.shortage > 0 AND spare > 0 AND short.color_id IS DISTINCT FROM other.color_id
QUALIFY place <= 3

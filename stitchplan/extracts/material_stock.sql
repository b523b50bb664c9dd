-- What all stock rows of a material can give.
SELECT raw_material_id, sum(greatest(on_hand, 0) + greatest(inspect, 0)) AS stock
FROM inventory_extract
GROUP BY raw_material_id

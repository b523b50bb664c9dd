-- Rules between materials, counted by brute force.
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY raw_material_id) AS order_count
    FROM (
        SELECT DISTINCT manufacture_id, raw_material_id
        FROM raw_allocations
        WHERE quantity_required > 0
    )
)
SELECT a.raw_material_id AS if_material_id, b.raw_material_id AS then_material_id,
       count(*) AS together, together / a.order_count AS confidence,
       confidence / (b.order_count / (SELECT count(DISTINCT manufacture_id) FROM uses)) AS lift
FROM uses a
JOIN uses b USING (manufacture_id)
WHERE a.raw_material_id <> b.raw_material_id
GROUP BY if_material_id, then_material_id, a.order_count, b.order_count
HAVING together >= 10 AND together * 5 >= a.order_count * 3

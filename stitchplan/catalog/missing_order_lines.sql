-- Strong rules that an active order breaks.
WITH uses AS (
    SELECT DISTINCT manufacture_id, raw_material_id FROM raw_allocations WHERE quantity_required > 0
)
SELECT u.manufacture_id, r.then_material_id AS raw_material_id, count(*) AS rule_count,
       last(r.if_material_id ORDER BY r.confidence, r.if_material_id) AS if_material_id,
       max(r.confidence) AS confidence,
       last(r.lift ORDER BY r.confidence, r.if_material_id) AS lift
FROM uses u
JOIN manufacture_orders o USING (manufacture_id)
JOIN material_pair_rules r ON r.if_material_id = u.raw_material_id
ANTI JOIN uses present
    ON present.manufacture_id = u.manufacture_id AND present.raw_material_id = r.then_material_id
WHERE o.status_id NOT IN (20, 90, 95) AND o.mfg_order_type_id <> 820 AND r.confidence >= 0.9
GROUP BY u.manufacture_id, r.then_material_id

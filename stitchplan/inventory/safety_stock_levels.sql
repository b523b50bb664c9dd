-- The spread of 26 weeks of demand, and of the lead time.
WITH needs AS MATERIALIZED (
    SELECT raw_material_id, (material_date::DATE - DATE '2024-03-31') // 7 AS week, quantity_required
    FROM raw_allocations
    JOIN manufacture_orders USING (manufacture_id)
    JOIN planned_materials USING (raw_material_id)
    WHERE quantity_required > 0 AND status_id <> 95
      AND material_date >= DATE '2024-03-31' AND material_date < DATE '2024-09-29'
),
weekly AS (
    SELECT raw_material_id, sum(quantity_required)::DOUBLE AS demand
    FROM (FROM needs UNION ALL SELECT DISTINCT raw_material_id, unnest(range(26)), 0 FROM needs)
    GROUP BY raw_material_id, week
)
SELECT raw_material_id, avg(demand) AS weekly_mean, stddev_pop(demand) AS weekly_sd,
       lead_mean, lead_sd,
       1.645 * sqrt(lead_mean / 7 * weekly_sd ** 2 + (weekly_mean * lead_sd / 7) ** 2)
           AS safety_stock,
       weekly_mean * lead_mean / 7 + safety_stock AS reorder_point
FROM weekly
JOIN material_lead_times USING (raw_material_id)
GROUP BY raw_material_id, lead_mean, lead_sd

-- Each material's demand, stock and supply, and what its lines are left short of.
WITH needed AS (
    SELECT raw_material_id, sum(greatest(l.pending, 0)) AS need,
           sum(greatest(c.pending, 0)) AS missing, min(prd) FILTER (c.pending > 0) AS first_prd
    FROM mo_line_extract l
    JOIN coverage_status c USING (serial_number, raw_material_id, line_no)
    GROUP BY raw_material_id
),
coming AS (SELECT raw_material_id, sum(delivery) AS deliveries FROM open_supply GROUP BY ALL)
SELECT raw_material_id, part_number, coalesce(need, 0)::DECIMAL(28, 4) AS demand,
       coalesce(stock, 0)::DECIMAL(28, 4) AS stock,
       coalesce(deliveries, 0)::DECIMAL(28, 4) AS incoming,
       coalesce(missing, 0)::DECIMAL(28, 4) AS shortage,
       (coalesce(stock, 0) + incoming - demand)::DECIMAL(28, 4) AS net, first_prd AS first_short_prd
FROM needed
FULL JOIN material_stock USING (raw_material_id)
FULL JOIN coming USING (raw_material_id)
JOIN raw_materials USING (raw_material_id)

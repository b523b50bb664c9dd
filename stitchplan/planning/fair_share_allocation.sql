-- Demands that fit when everybody is capped at them are met; the others share what is left.
WITH demands AS (
    SELECT raw_material_id, customer, sum(pending)::DECIMAL(28, 4) AS demand
    FROM mo_line_extract
    WHERE pending > 0
    GROUP BY raw_material_id, customer
),
coming AS (
    SELECT raw_material_id, sum(greatest(delivery, 0)) AS deliveries FROM open_supply GROUP BY ALL
),
judged AS (
    SELECT d.*, coalesce(stock, 0) + coalesce(deliveries, 0) AS supply,
           supply >= (
               SELECT sum(least(other.demand, d.demand))
               FROM demands other
               WHERE other.raw_material_id = d.raw_material_id
           ) AS met
    FROM demands d
    LEFT JOIN material_stock USING (raw_material_id)
    LEFT JOIN coming USING (raw_material_id)
)
SELECT raw_material_id, customer, demand,
       if(met, demand::DOUBLE,
          (supply - sum(if(met, demand, 0)) OVER material)::DOUBLE
              / count_if(NOT met) OVER material) AS granted
FROM judged
WINDOW material AS (PARTITION BY raw_material_id)
QUALIFY NOT bool_and(met) OVER material

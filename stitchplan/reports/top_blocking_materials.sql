-- Each customer's ten materials that alone block the most orders.
WITH blocks AS (
    SELECT *, count(*) OVER (PARTITION BY serial_number) = 1 AS sole
    FROM (
        SELECT DISTINCT serial_number, customer, make, raw_material_id
        FROM coverage_run
        WHERE pending > 0
    )
),
counted AS (
    SELECT customer, raw_material_id, count(*) AS blocked_orders,
           count(*) FILTER (sole) AS sole_orders, sum(if(sole, make, 0))::DECIMAL(28, 4) AS pieces
    FROM blocks
    GROUP BY customer, raw_material_id
)
SELECT customer,
       row_number() OVER (
           PARTITION BY customer ORDER BY sole_orders DESC, blocked_orders DESC, raw_material_id
       )::INTEGER AS place,
       raw_material_id, blocked_orders, sole_orders, pieces
FROM counted
QUALIFY place <= 10

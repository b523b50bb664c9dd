-- The weekly balance and the lowest that it will be from then on.
WITH weeks AS (
    SELECT raw_material_id, due_day - dayofweek(due_day)::INTEGER AS week_start,
           sum(inflow)::DECIMAL(28, 4) AS inflow, sum(outflow)::DECIMAL(28, 4) AS outflow
    FROM material_movements
    GROUP BY ALL
),
balances AS (
    SELECT *,
           sum(inflow - outflow) OVER (
               PARTITION BY raw_material_id ORDER BY week_start
           )::DECIMAL(28, 4) AS balance
    FROM weeks
)
SELECT *, greatest(0, min(balance) OVER ahead)::DECIMAL(28, 4) AS promisable
FROM balances
WINDOW ahead AS (
    PARTITION BY raw_material_id ORDER BY week_start
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
)

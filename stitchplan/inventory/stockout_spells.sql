-- Days with a negative balance, grouped by the day on which it recovers.
WITH balances AS (
    SELECT raw_material_id, due_day,
           sum(sum(inflow - outflow)) OVER (
               PARTITION BY raw_material_id ORDER BY due_day
           ) AS balance
    FROM material_movements
    GROUP BY raw_material_id, due_day
),
recoveries AS (
    SELECT *,
           min(if(balance >= 0, due_day, NULL)) OVER (
               PARTITION BY raw_material_id ORDER BY due_day DESC
           ) AS recovery_day
    FROM balances
)
SELECT raw_material_id, min(due_day) AS start_day, recovery_day,
       max(-balance)::DECIMAL(28, 4) AS peak_deficit,
       first(due_day ORDER BY balance, due_day) AS peak_day
FROM recoveries
WHERE balance < 0
GROUP BY raw_material_id, recovery_day

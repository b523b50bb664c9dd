-- Each forecast order's needs against the daily balances and the vendors' lead times.
WITH lines AS (
    SELECT DISTINCT a.manufacture_id, o.material_date, a.raw_material_id, a.quantity_required AS asked,
           coalesce(a.quantity_adjust, 0) AS adjust, coalesce(a.quantity_withdrawn, 0) AS withdrawn,
           w.warehouse_id
    FROM raw_allocations a
    JOIN manufacture_orders o USING (manufacture_id)
    JOIN planned_materials USING (raw_material_id)
    LEFT JOIN warehouses w
        ON w.warehouse_id = if(a.use_trim_warehouse = 0, o.stock_warehouse_id, o.trim_warehouse_id)
    WHERE asked > 0 AND asked + adjust > withdrawn AND status_id = 20 AND mfg_order_type_id <> 820
),
needs AS (
    SELECT manufacture_id, material_date, raw_material_id, sum(asked + adjust - withdrawn) AS need
    FROM lines
    GROUP BY ALL
),
daily AS MATERIALIZED (
    SELECT raw_material_id AS material, due_day,
           sum(sum(inflow - outflow)) OVER (PARTITION BY material ORDER BY due_day) AS balance
    FROM material_movements
    GROUP BY 1, 2
),
options AS (
    SELECT n.*, DATE '2024-10-01' + ceil(lead_mean)::INTEGER AS buy_day,
           (SELECT min(due_day) FROM daily d
            WHERE d.material = n.raw_material_id AND NOT EXISTS (
                FROM daily later
                WHERE later.material = d.material AND later.due_day >= d.due_day
                  AND later.balance < n.need
            )) AS free_day
    FROM needs n
    JOIN material_lead_times USING (raw_material_id)
),
ready AS (
    SELECT *, free_day IS NULL OR buy_day < free_day AS bought,
           if(bought, buy_day, free_day) AS ready_day
    FROM options
)
SELECT manufacture_id AS serial_number, max(ready_day) AS promise_day,
       first(raw_material_id ORDER BY ready_day DESC, raw_material_id) AS limiting_material_id,
       count(*) FILTER (bought) AS buy_count,
       if(promise_day < material_date, 0, promise_day - material_date::DATE)::INTEGER AS delay_days
FROM ready
GROUP BY manufacture_id, material_date

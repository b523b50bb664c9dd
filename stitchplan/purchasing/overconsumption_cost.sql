-- Material that finished orders used beyond plan, at the last price before it was needed.
WITH excesses AS (
    SELECT warehouse_id, material_date, raw_material_id,
           coalesce(quantity_withdrawn, 0) - quantity_required - coalesce(quantity_adjust, 0)
               AS extra
    FROM raw_allocations
    JOIN manufacture_orders USING (manufacture_id)
    WHERE status_id = 90 AND material_date IS NOT NULL AND extra > 0
),
prices AS (
    SELECT raw_material_id, order_date, arg_max(unit_price, purchase_detail_id) AS price
    FROM purchase_lines
    WHERE unit_price > 0
    GROUP BY raw_material_id, order_date
)
SELECT warehouse_id, date_trunc('month', material_date)::DATE AS month_start,
       count(*) AS line_count, count(*) - count(price) AS unpriced_lines,
       sum(extra)::DECIMAL(28, 4) AS excess,
       sum(extra::DECIMAL(19, 4) * coalesce(price, 0)) AS cost
FROM excesses e
ASOF LEFT JOIN prices p ON e.raw_material_id = p.raw_material_id AND material_date >= order_date
GROUP BY warehouse_id, month_start

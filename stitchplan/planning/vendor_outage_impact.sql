-- Every line's shortfall with and without each vendor of its material.
WITH shares AS (
    SELECT raw_material_id, vendor, sum(delivery) AS share,
           sum(sum(delivery)) OVER (PARTITION BY raw_material_id) AS supply
    FROM open_supply
    WHERE delivery > 0
    GROUP BY raw_material_id, vendor
),
lines AS (
    SELECT *, sum(residual) OVER (PARTITION BY raw_material_id ORDER BY demand_before) AS through
    FROM stock_cover
),
shortfalls AS (
    SELECT vendor, raw_material_id, serial_number,
           least(residual, greatest(through - supply, 0)) AS with_vendor,
           least(residual, greatest(through - supply + share, 0)) AS without_vendor
    FROM shares
    LEFT JOIN lines USING (raw_material_id)
    WHERE vendor IS NOT NULL
)
SELECT vendor, sum(without_vendor - with_vendor)::DECIMAL(28, 4) AS extra_shortage,
       count(DISTINCT raw_material_id) FILTER (without_vendor > with_vendor) AS material_count,
       count(*) FILTER (with_vendor = 0 AND without_vendor > 0) AS line_count,
       count(DISTINCT serial_number) FILTER (with_vendor = 0 AND without_vendor > 0) AS order_count
FROM shortfalls
GROUP BY vendor

-- Bins with more booked against them than they hold and have on order.
SELECT stock_location_id, raw_material_id, stock_warehouse_id AS warehouse_id,
       coalesce(list_sum([x FOR x IN [stock_on_hand, stock_inspect, stock_ordered] IF x > 0]), 0)
           ::DECIMAL(28, 4) AS expected,
       allocated, forecast, (allocated + forecast - expected)::DECIMAL(28, 4) AS excess,
       if(allocated > expected, 'released', 'forecast') AS cause,
       stock_on_hand IS NULL OR stock_inspect IS NULL OR stock_ordered IS NULL AS counter_missing
FROM stock_locations
JOIN planned_materials USING (raw_material_id)
JOIN stock_commitments USING (stock_location_id)
WHERE excess > 0

-- What each stock location still owes to released and to forecast orders.
WITH owed AS (
    SELECT a.stock_location_id, o.status_id,
           a.quantity_required + coalesce(a.quantity_adjust, 0) - a.quantity_withdrawn AS quantity
    FROM raw_allocations a
    JOIN manufacture_orders o USING (manufacture_id)
    WHERE o.blanket_order_id IS NULL AND quantity > 0
)
SELECT stock_location_id,
       coalesce(sum(quantity) FILTER (status_id BETWEEN 40 AND 89), 0)::DECIMAL(28, 4) AS allocated,
       coalesce(sum(quantity) FILTER (status_id = 20), 0)::DECIMAL(28, 4) AS forecast
FROM stock_locations
LEFT JOIN owed USING (stock_location_id)
GROUP BY stock_location_id

-- Each purchase line's schedule once both streams have arrived.
WITH pairs AS (
    SELECT *, scheduled_delivery_date >= TIMESTAMP '2024-10-01 12:00:00' AS ahead
    FROM po_delivery_details
    JOIN po_deliveries USING (po_delivery_id)
    WHERE delivery_quantity > 0
)
SELECT purchase_detail_id, count(*) AS delivery_count,
       sum(if(NOT ahead, delivery_quantity, 0))::DECIMAL(28, 4) AS due,
       sum(if(ahead, delivery_quantity, 0))::DECIMAL(28, 4) AS upcoming,
       sum(if(ahead IS NULL, delivery_quantity, 0))::DECIMAL(28, 4) AS undated,
       min(scheduled_delivery_date) FILTER (ahead) AS next_date
FROM pairs
GROUP BY purchase_detail_id

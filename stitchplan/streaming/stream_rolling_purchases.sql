-- Four-week purchase totals once all orders have arrived.
WITH periods AS (
    SELECT *, order_date::DATE - dayofweek(order_date)::INTEGER - unnest([0, 7, 14, 21]) AS sunday
    FROM purchase_orders
    WHERE status_id <> 95
)
SELECT vendor_id, sunday::TIMESTAMP AS period_start, count(*) AS order_count,
       sum(coalesce(sub_total, 0))::DECIMAL(28, 4) AS amount
FROM periods
GROUP BY vendor_id, sunday

-- Exact quantiles of each vendor's valid lead times.
SELECT vendor_id, count(*) AS order_count, quantile_disc(days, 0.5) AS p50,
       quantile_disc(days, 0.9) AS p90, quantile_disc(days, 0.99) AS p99
FROM (SELECT *, (schedule_date::DATE - order_date::DATE)::INTEGER AS days FROM purchase_orders)
WHERE days BETWEEN 0 AND 365
GROUP BY vendor_id

-- Spend, fill rate and rejection rate by vendor and quarter.
SELECT vendor_id, date_trunc('quarter', order_date)::DATE AS quarter_start,
       count(DISTINCT purchase_id) AS order_count, count(*) AS line_count,
       sum(quantity_ordered::DECIMAL(19, 4) * coalesce(unit_price, 0)) AS spend,
       avg(if(quantity_received + 1 >= quantity_ordered, 1, 0))
           FILTER (schedule_date < TIMESTAMP '2024-10-01 12:00:00') AS fill_rate,
       avg(if(quantity_rejected > 0, 1, 0)) FILTER (quantity_received > 0) AS reject_rate
FROM purchase_lines
WHERE quantity_ordered > 0
GROUP BY vendor_id, quarter_start

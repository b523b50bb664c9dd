-- The days from order to first goods of each material's usual vendor, or else of all vendors.
WITH leads AS MATERIALIZED (
    SELECT o.vendor_id, min(r.received_at)::DATE - o.order_date::DATE AS days
    FROM goods_receipts r
    JOIN purchase_details USING (purchase_detail_id)
    JOIN purchase_orders o USING (purchase_id)
    WHERE r.quantity > 0 AND r.received_at <= TIMESTAMP '2024-10-01 12:00'
    GROUP BY purchase_detail_id, o.vendor_id, o.order_date
    HAVING days BETWEEN 0 AND 365
),
vendors AS (
    SELECT vendor_id, avg(days) AS mean, stddev_pop(days) AS sd
    FROM leads GROUP BY vendor_id HAVING count(*) >= 5
)
SELECT raw_material_id,
       coalesce(mean, (SELECT avg(days) FROM leads), 0) AS lead_mean,
       coalesce(sd, (SELECT stddev_pop(days) FROM leads), 0) AS lead_sd
FROM raw_materials
JOIN component_library USING (component_id)
LEFT JOIN vendors USING (vendor_id)

-- Late deliveries by buyer, vendor and days overdue.
SELECT agent, vendor,
       CASE WHEN eta IS NULL THEN 'Undated'
            WHEN eta >= DATE '2024-10-01' - 7 THEN '0-7'
            WHEN eta >= DATE '2024-10-01' - 14 THEN '8-14'
            WHEN eta >= DATE '2024-10-01' - 30 THEN '15-30'
            ELSE '30+' END AS bucket,
       count(*) AS delivery_count, sum(delivery)::DECIMAL(28, 4) AS quantity,
       sum(delivery::DECIMAL(19, 4) * coalesce(unit_price, 0)) AS amount
FROM purchase_order_extract
WHERE status = 'Late' AND delivery > 0
GROUP BY agent, vendor, bucket

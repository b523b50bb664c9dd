-- The newest receipts that add up to each material's stock, and what they leave unexplained.
WITH parts AS MATERIALIZED (
    SELECT raw_material_id, unit_price, DATE '2024-10-01' - received_at::DATE AS days,
           if(conversion_factor > 0, conversion_factor, 1) AS factor,
           round(quantity::DECIMAL(28, 4) * factor, 4) AS size,
           greatest(least(size, stock + size - sum(size) OVER (
               PARTITION BY raw_material_id ORDER BY received_at DESC, receipt_id DESC
           )), 0) AS part
    FROM goods_receipts
    JOIN purchase_details USING (purchase_detail_id)
    JOIN material_stock USING (raw_material_id)
    JOIN planned_materials USING (raw_material_id)
    WHERE quantity > 0 AND received_at <= TIMESTAMP '2024-10-01 12:00'
),
buckets AS (
    SELECT raw_material_id,
           ['0-30', '31-90', '91-180', '181+'][1 + (days > 30)::INT + (days > 90)::INT
                                                 + (days > 180)::INT] AS bucket,
           sum(part) AS quantity, sum(if(unit_price > 0, 0, part)) AS unpriced,
           sum(if(unit_price > 0, part::DOUBLE * unit_price / factor, 0)) AS value
    FROM parts
    GROUP BY ALL
    UNION ALL
    SELECT raw_material_id, 'Unknown', stock - coalesce(sum(part), 0) AS rest, rest, 0
    FROM material_stock
    LEFT JOIN parts USING (raw_material_id)
    GROUP BY raw_material_id, stock
)
SELECT * REPLACE (quantity::DECIMAL(28, 4) AS quantity, unpriced::DECIMAL(28, 4) AS unpriced)
FROM buckets
WHERE quantity > 0

-- Prices at least three times above or below their material's median.
WITH medians AS (
    SELECT raw_material_id, median(unit_price::DECIMAL(24, 5)) AS middle
    FROM purchase_details
    WHERE unit_price > 0
    GROUP BY raw_material_id
    HAVING count(*) >= 5
)
SELECT purchase_detail_id, raw_material_id, unit_price, middle::DOUBLE AS median_price,
       unit_price::DOUBLE / median_price AS ratio
FROM purchase_details
JOIN medians USING (raw_material_id)
WHERE unit_price > 0 AND (unit_price >= 3 * middle OR 3 * unit_price <= middle)

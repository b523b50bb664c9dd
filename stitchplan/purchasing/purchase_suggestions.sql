-- Each shortage in whole purchase units, at the last price paid.
WITH prices AS (
    SELECT raw_material_id, last(unit_price ORDER BY order_date, purchase_detail_id) AS last_price
    FROM purchase_lines
    WHERE unit_price > 0
    GROUP BY raw_material_id
),
short AS (
    SELECT raw_material_id, shortage, vendor_id, (shortage * 10000)::HUGEINT AS missing,
           (if(conversion_factor > 0, conversion_factor, 1) * 10000)::HUGEINT AS unit
    FROM material_balance
    JOIN raw_materials USING (raw_material_id)
    JOIN component_library USING (component_id)
    WHERE shortage > 0
)
SELECT raw_material_id, shortage, ((missing + unit - 1) // unit)::BIGINT AS buy_quantity,
       company_number AS vendor, last_price, (buy_quantity * last_price)::DECIMAL(28, 4) AS cost
FROM short
LEFT JOIN prices USING (raw_material_id)
LEFT JOIN addresses ON address_id = vendor_id

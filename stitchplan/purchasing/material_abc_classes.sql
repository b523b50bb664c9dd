-- Materials ranked by spend, with the share of the spend that ranks above each.
WITH spends AS (
    SELECT raw_material_id, sum(quantity_ordered::DECIMAL(19, 4) * unit_price) AS spend
    FROM purchase_lines
    WHERE quantity_ordered > 0 AND unit_price > 0
    GROUP BY raw_material_id
),
ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(spend) OVER ranking - spend AS above,
           sum(spend) OVER () AS overall
    FROM spends
    WINDOW ranking AS (ORDER BY spend DESC, raw_material_id)
)
SELECT raw_material_id, spend, place, above::DOUBLE / overall::DOUBLE AS share_before,
       CASE WHEN above * 5 < overall * 4 THEN 'A'
            WHEN above * 20 < overall * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked

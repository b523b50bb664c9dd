-- Each distinct open quantity of a material and order number, less what is scheduled for them.
WITH outstanding AS (
    SELECT raw_material_id, po,
           coalesce(sum(delivery) FILTER (delivery > 0 AND status <> 'Complete'), 0) AS quantity
    FROM purchase_order_extract
    GROUP BY raw_material_id, po
),
open_quantities AS (
    SELECT raw_material_id, po, open_quantity, ordered, eta_po, min(row_no) AS first_row
    FROM purchase_order_extract
    WHERE open_quantity > 0
    GROUP BY ALL
)
SELECT raw_material_id, po,
       row_number() OVER (PARTITION BY raw_material_id, po ORDER BY first_row)::INTEGER AS gap_no,
       open_quantity, ordered, eta_po, quantity::DECIMAL(28, 4) AS scheduled,
       (open_quantity - quantity)::DECIMAL(28, 4) AS gap, gap * 20 >= ordered AS qualifies
FROM open_quantities
JOIN outstanding USING (raw_material_id, po)

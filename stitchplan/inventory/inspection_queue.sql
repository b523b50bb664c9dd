-- Draws on stock under inspection by stock row, queued per warehouse.
WITH awaited AS (
    SELECT stock_row_id, d.raw_material_id, i.warehouse_id,
           sum(quantity)::DECIMAL(28, 4) AS quantity,
           count(DISTINCT serial_number) AS order_count, min(prd) AS needed_by
    FROM allocation_ledger d
    JOIN mo_line_extract USING (serial_number, raw_material_id, line_no)
    JOIN inventory_extract i USING (stock_row_id)
    WHERE tier LIKE '%inspect'
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (
           PARTITION BY warehouse_id ORDER BY needed_by NULLS LAST, quantity DESC, stock_row_id
       ) AS queue_no
FROM awaited

-- What each open line gets from its material's whole stock.
WITH queue AS (
    SELECT *,
           sum(pending) OVER (
               PARTITION BY raw_material_id ORDER BY prd NULLS LAST, serial_number, line_no
           ) - pending AS ahead
    FROM mo_line_extract
    WHERE pending > 0
)
SELECT serial_number, raw_material_id, line_no, pending, ahead::DECIMAL(28, 4) AS demand_before,
       least(pending, greatest(coalesce(stock, 0) - ahead, 0))::DECIMAL(18, 4) AS from_stock,
       (pending - from_stock)::DECIMAL(18, 4) AS residual
FROM queue
LEFT JOIN material_stock USING (raw_material_id)

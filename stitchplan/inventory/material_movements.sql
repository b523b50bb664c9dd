-- Dated inflows and outflows; the past counts as the as-of day.
SELECT raw_material_id, greatest(due::DATE, DATE '2024-10-01') AS due_day, inflow, outflow
FROM (
    SELECT raw_material_id, TIMESTAMP '2024-10-01' AS due, stock AS inflow, 0 AS outflow
    FROM material_stock
    UNION ALL
    SELECT raw_material_id, eta, delivery, 0 FROM open_supply
    UNION ALL
    SELECT raw_material_id, prd, 0, pending FROM mo_line_extract WHERE pending > 0
)
WHERE due IS NOT NULL

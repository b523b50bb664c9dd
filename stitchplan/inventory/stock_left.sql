-- Each stock row less its draws.
WITH drawn AS (
    SELECT stock_row_id, sum(quantity) FILTER (tier LIKE '%onhand') AS from_on_hand,
           sum(quantity) FILTER (tier LIKE '%inspect') AS from_inspect
    FROM allocation_ledger
    GROUP BY stock_row_id
)
SELECT stock_row_id, raw_material_id,
       (on_hand - coalesce(from_on_hand, 0))::DECIMAL(18, 4) AS on_hand_left,
       (inspect - coalesce(from_inspect, 0))::DECIMAL(18, 4) AS inspect_left,
       CASE WHEN on_hand_left <= 0 AND inspect_left <= 0 THEN 'empty'
            WHEN raw_material_id IN (SELECT raw_material_id FROM mo_line_extract WHERE pending > 0)
                THEN 'surplus'
            ELSE 'idle' END AS state
FROM inventory_extract
LEFT JOIN drawn USING (stock_row_id)

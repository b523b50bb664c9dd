-- The allocation played through one line at a time: every draw, negative deliveries included.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT serial_number, raw_material_id, line_no, stock_warehouse_id, pending,
           row_number() OVER (
               PARTITION BY raw_material_id ORDER BY prd NULLS LAST, serial_number, line_no
           ) AS turn
    FROM mo_line_extract
    WHERE pending > 0
),
opening AS (
    SELECT raw_material_id, stock_row_id, NULL::BIGINT AS supply_no, warehouse_id,
           on_hand AS balance, greatest(inspect, 0) AS inspect
    FROM inventory_extract
    UNION ALL
    SELECT raw_material_id, NULL, supply_no, NULL, delivery, 0 FROM open_supply
),
walk AS (
    SELECT raw_material_id, stock_row_id, supply_no, warehouse_id, 0::BIGINT AS turn,
           0::BIGINT AS visit, false AS own,
           0::DECIMAL(28, 4) AS drawn, 0::DECIMAL(28, 4) AS inspect_drawn,
           balance::DECIMAL(28, 4) AS balance, inspect::DECIMAL(28, 4) AS inspect
    FROM opening
    UNION ALL
    SELECT raw_material_id, stock_row_id, supply_no, warehouse_id, turn, visit, own,
           if(reached, least(offered, need), 0) AS taken,
           if(reached, least(inspect, need - taken), 0) AS inspect_taken,
           balance - taken, inspect - inspect_taken
    FROM (
        SELECT *, min(need) OVER (PARTITION BY raw_material_id ORDER BY visit) > 0 AS reached
        FROM (
            SELECT *, row_number() OVER visits AS visit,
                   pending - sum(offered + inspect) OVER visits + offered + inspect AS need
            FROM (
                SELECT w.raw_material_id, stock_row_id, supply_no, warehouse_id, balance, inspect,
                       l.turn, l.pending, (warehouse_id = l.stock_warehouse_id) IS TRUE AS own,
                       if(supply_no IS NULL, greatest(balance, 0), balance) AS offered
                FROM walk w
                JOIN lines l ON l.raw_material_id = w.raw_material_id AND l.turn = w.turn + 1
                WHERE balance <> 0 OR inspect > 0
            )
            WINDOW visits AS (
                PARTITION BY raw_material_id
                ORDER BY supply_no NULLS FIRST, own DESC, if(own, 0, balance) DESC,
                         warehouse_id NULLS LAST, stock_row_id
            )
        )
    )
),
draws AS (
    SELECT *, 2 * visit AS step, 'onhand' AS counter, drawn AS quantity FROM walk
    UNION ALL
    SELECT *, 2 * visit + 1, 'inspect', inspect_drawn FROM walk
)
SELECT serial_number, raw_material_id, line_no, step, stock_row_id, supply_no, quantity,
       CASE WHEN supply_no IS NOT NULL THEN 'po'
            WHEN own THEN counter
            ELSE 'transfer_' || counter END AS tier
FROM draws
JOIN lines USING (raw_material_id, turn)
WHERE quantity <> 0

-- Each line's draws as text.
WITH pieces AS (
    SELECT *, coalesce(source, 'None') AS origin, CASE tier
        WHEN 'onhand' THEN concat(' 1.0_(OnHand: ', quantity)
        WHEN 'inspect' THEN concat(' 1.0_(Inspect: ', quantity)
        WHEN 'transfer_onhand' THEN concat(' 2.1_(WH: ', origin, ', Delivery: ', quantity)
        WHEN 'transfer_inspect' THEN concat(' 2.1_(WH Inspect: ', origin, ', Delivery: ', quantity)
        ELSE concat(' 3.0_(PO: ', origin, ', ETA: ',
                    coalesce(strftime(eta, '%Y-%m-%d %H:%M:%S'), 'NaT'), ', Delivery: ', quantity)
    END || ') --> ' AS piece
    FROM allocation_ledger
)
SELECT serial_number, raw_material_id, line_no,
       coalesce(string_agg(piece, '' ORDER BY step_no), '') AS log
FROM mo_line_extract
LEFT JOIN pieces USING (serial_number, raw_material_id, line_no)
GROUP BY serial_number, raw_material_id, line_no

-- The delivery and the transfer that each line names.
WITH drawn AS (
    SELECT serial_number, raw_material_id, line_no, max(supply_no) AS supply_no,
           max('Inspect') FILTER (tier LIKE '%inspect') AS inspect,
           last(source ORDER BY step_no) FILTER (tier LIKE 'transfer%') AS wh,
           last(quantity ORDER BY step_no) FILTER (tier NOT IN ('onhand', 'inspect')) AS balance
    FROM allocation_ledger
    GROUP BY serial_number, raw_material_id, line_no
),
last_rows AS (
    SELECT raw_material_id, max(supply_no) AS last_supply_no FROM open_supply GROUP BY ALL
)
SELECT serial_number, c.raw_material_id, line_no, d.inspect, d.wh,
       coalesce(d.balance, 0) AS delivery_balance, s.eta, s.po, s.unit_price AS unit_cost,
       s.vendor, s.vendor AS preferent_vendor, s.agent AS purchase_agent,
       s.warehouse AS stock_warehouse_po
FROM coverage_status c
LEFT JOIN drawn d USING (serial_number, raw_material_id, line_no)
LEFT JOIN last_rows USING (raw_material_id)
LEFT JOIN open_supply s
    ON s.raw_material_id = c.raw_material_id
    AND s.supply_no = if(c.pending > 0, last_supply_no, d.supply_no)

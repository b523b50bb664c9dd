-- Each vendor's supply before and after projection.
WITH pairs AS (
    SELECT e.vendor, p.action, if(e.status = 'Complete', 0, e.delivery) AS old_supply,
           if(p.status = 'Complete', 0, p.delivery) AS new_supply
    FROM purchase_order_extract e
    JOIN po_schedule_projection p USING (raw_material_id, row_no)
)
SELECT vendor, count(*) FILTER (action = 'filled') AS filled_rows,
       count(*) FILTER (action = 'overwritten') AS overwritten_rows,
       sum(old_supply)::DECIMAL(28, 4) AS supply_before,
       sum(new_supply)::DECIMAL(28, 4) AS supply_after,
       sum(if(action = 'overwritten', old_supply, 0))::DECIMAL(28, 4) AS schedule_replaced,
       sum(if(action = 'kept', 0, new_supply))::DECIMAL(28, 4) AS projected_supply
FROM pairs
GROUP BY vendor

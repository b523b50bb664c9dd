-- Each issued purchase line with every delivery of its order, and whether that has arrived.
WITH schedule AS (
    SELECT d.purchase_detail_id, h.po_delivery_id, h.scheduled_delivery_date AS scheduled_date,
           coalesce(q.delivery_quantity, 0) AS scheduled, d.quantity_ordered, d.quantity_received
    FROM purchase_details d
    JOIN purchase_orders o USING (purchase_id)
    JOIN code_names state ON state.code_id = o.status_id
    JOIN planned_materials USING (raw_material_id)
    LEFT JOIN po_deliveries h USING (purchase_id)
    LEFT JOIN po_delivery_details q USING (po_delivery_id, purchase_detail_id)
    WHERE d.quantity_ordered > 0 AND state.code_name = 'Issued'
),
by_date AS (
    SELECT dates.purchase_detail_id, dates.scheduled_date,
           sum(other.scheduled) FILTER (other.scheduled_date <= dates.scheduled_date) AS cumulative,
           count(*) FILTER ((other.scheduled_date <= dates.scheduled_date) IS NOT TRUE) AS left_out
    FROM (SELECT DISTINCT purchase_detail_id, scheduled_date FROM schedule) dates
    JOIN schedule other USING (purchase_detail_id)
    WHERE other.scheduled > 0
    GROUP BY dates.purchase_detail_id, dates.scheduled_date
)
SELECT s.purchase_detail_id, po_delivery_id, s.scheduled_date, scheduled,
       cumulative::DECIMAL(28, 4) AS cumulative,
       CASE WHEN scheduled <= 0 OR cumulative <= quantity_received + 1 THEN 'Complete'
            WHEN s.scheduled_date >= TIMESTAMP '2024-10-01 12:00:00' THEN 'OnTime'
            ELSE 'Late' END AS status,
       if(left_out > 0, scheduled,
          least(scheduled, quantity_ordered - quantity_received))::DECIMAL(18, 4) AS delivery
FROM schedule s
LEFT JOIN by_date b
    ON b.purchase_detail_id = s.purchase_detail_id
    AND b.scheduled_date IS NOT DISTINCT FROM s.scheduled_date

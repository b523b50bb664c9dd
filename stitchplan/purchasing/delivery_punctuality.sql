-- Each line's schedule by day, against the running total of its receipts.
WITH schedule AS (
    SELECT q.purchase_detail_id, d.scheduled_delivery_date::DATE AS due_day, o.vendor_id,
           sum(q.delivery_quantity)::DECIMAL(28, 4) AS scheduled,
           sum(scheduled) OVER (PARTITION BY q.purchase_detail_id ORDER BY due_day) AS due
    FROM po_delivery_details q
    JOIN po_deliveries d USING (po_delivery_id)
    JOIN purchase_details l USING (purchase_detail_id, purchase_id)
    JOIN purchase_orders o USING (purchase_id)
    WHERE q.delivery_quantity > 0 AND due_day IS NOT NULL AND o.status_id <> 95
    GROUP BY 1, 2, 3
),
totals AS MATERIALIZED (
    SELECT purchase_detail_id AS line, received_at::DATE AS got_day,
           sum(sum(quantity)) OVER (PARTITION BY line ORDER BY got_day) AS got
    FROM goods_receipts
    WHERE received_at <= TIMESTAMP '2024-10-01 12:00'
    GROUP BY 1, 2
),
matched AS (
    SELECT s.*,
           (SELECT min(got_day) FROM totals t
            WHERE t.line = s.purchase_detail_id AND NOT EXISTS (
                FROM totals later
                WHERE later.line = t.line AND later.got_day >= t.got_day AND later.got + 1 < s.due
            )) AS arrived_day,
           (SELECT arg_max(got, got_day) FROM totals t
            WHERE t.line = s.purchase_detail_id AND got_day <= s.due_day) AS got
    FROM schedule s
)
SELECT purchase_detail_id, due_day, vendor_id, scheduled, arrived_day,
       (arrived_day - due_day)::INTEGER AS days_late,
       CASE WHEN days_late <= 0 THEN 'on_time' WHEN days_late > 0 THEN 'late'
            WHEN due_day < DATE '2024-10-01' THEN 'overdue' ELSE 'open' END AS state,
       least(greatest(coalesce(got, 0) - (due - scheduled), 0), scheduled)::DECIMAL(28, 4)
           AS on_time_quantity
FROM matched

-- Received quantities of purchase lines against their goods receipts, where they differ.
WITH alike AS (
    SELECT purchase_detail_id, sum(quantity) AS net,
           greatest(sum(sign(quantity))::INTEGER - 1, 0) * abs(quantity)::DECIMAL(28, 4) AS again
    FROM goods_receipts
    GROUP BY purchase_detail_id, received_at::DATE, abs(quantity)
)
SELECT purchase_detail_id, purchase_id, raw_material_id,
       quantity_received::DECIMAL(28, 4) AS booked,
       coalesce(sum(net), 0)::DECIMAL(28, 4) AS posted,
       coalesce(sum(again), 0)::DECIMAL(28, 4) AS repeated,
       (posted - coalesce(booked, 0))::DECIMAL(28, 4) AS difference,
       CASE WHEN booked IS NULL THEN 'unknown_line'
            WHEN posted < booked THEN 'receipts_missing'
            WHEN posted - repeated <= booked THEN 'posted_twice'
            ELSE 'receipts_in_excess' END AS finding
FROM purchase_details
FULL JOIN alike USING (purchase_detail_id)
GROUP BY purchase_detail_id, purchase_id, raw_material_id, quantity_received
HAVING posted IS DISTINCT FROM booked

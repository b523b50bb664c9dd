-- The rows that are not complete after projection, in order of arrival.
SELECT raw_material_id,
       row_number() OVER (
           PARTITION BY raw_material_id ORDER BY p.eta NULLS LAST, row_no
       ) AS supply_no,
       e.purchase_detail_id, p.po, p.delivery, p.eta, p.status, p.action <> 'kept' AS projected,
       e.vendor, e.agent, e.warehouse, e.unit_price
FROM po_schedule_projection p
JOIN purchase_order_extract e USING (raw_material_id, row_no)
WHERE p.status <> 'Complete'

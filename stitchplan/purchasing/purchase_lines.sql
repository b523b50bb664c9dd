-- The lines of purchase orders that are not void.
SELECT * FROM purchase_details JOIN purchase_orders USING (purchase_id) WHERE status_id <> 95

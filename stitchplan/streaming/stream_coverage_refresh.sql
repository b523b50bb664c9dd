-- The coverage table once all orders have arrived.
SELECT * FROM coverage_status

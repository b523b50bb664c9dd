-- The status totals of an uninterrupted run.
SELECT status, status_pn, count(*) AS line_count, count(DISTINCT serial_number) AS order_count,
       sum(pending_static)::DECIMAL(28, 4) AS pending_static,
       sum(pending)::DECIMAL(28, 4) AS pending
FROM coverage_run
GROUP BY status, status_pn

-- Lines that needed something, rolled up by customer, plant and category.
SELECT (3 - bit_count(grouping(customer, good_warehouse, category)))::INTEGER AS depth,
       customer, good_warehouse, category,
       count(*) AS line_count, count(DISTINCT serial_number) AS order_count,
       count(DISTINCT serial_number) FILTER (pending > 0) AS short_orders,
       avg(if(status_pn IN ('On Hand', 'On Track'), 1, 0)) AS covered_share
FROM coverage_run
WHERE pending_static > 0
GROUP BY ROLLUP (customer, good_warehouse, category)
HAVING count(*) > 0

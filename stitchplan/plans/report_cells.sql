-- The cells of the seven reports.
SELECT 'shortage_by_customer' AS report, category AS row_label, customer AS column_label, quantity
FROM shortage_by_customer
UNION ALL
SELECT 'shortage_by_part_number', * FROM shortage_by_part_number
UNION ALL
SELECT 'shortage_aging', bucket, 'Pending', quantity FROM shortage_aging
UNION ALL
SELECT 'transfer_by_subcategory', * FROM transfer_by_subcategory
UNION ALL
SELECT 'late_supply_by_vendor', * FROM late_supply_by_vendor
UNION ALL
SELECT 'ontime_supply_by_category', * FROM ontime_supply_by_category
UNION ALL
SELECT 'weekly_coverage_trend', year_week || ' ' || category,
       unnest(['On Hand', 'On Track', 'Late', 'Material Needed', 'Pending']),
       unnest([on_hand, on_track, late, material_needed, pending])
FROM weekly_coverage_trend

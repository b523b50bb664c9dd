-- Each positive open delivery against the lines that draw on it.
WITH usage AS (
    SELECT raw_material_id, supply_no, sum(quantity) AS drawn, min(prd) AS first_need
    FROM allocation_ledger
    JOIN mo_line_extract USING (serial_number, raw_material_id, line_no)
    GROUP BY raw_material_id, supply_no
)
SELECT raw_material_id, supply_no, po, agent, coalesce(drawn, 0)::DECIMAL(18, 4) AS used,
       (delivery - used)::DECIMAL(18, 4) AS unused, first_need,
       CASE WHEN used = 0 THEN 'cancel'
            WHEN first_need < eta THEN 'expedite'
            WHEN first_need >= eta THEN 'keep'
            ELSE 'confirm_date' END AS action,
       (first_need::DATE - eta::DATE)::INTEGER AS slack_days
FROM open_supply
LEFT JOIN usage USING (raw_material_id, supply_no)
WHERE delivery > 0

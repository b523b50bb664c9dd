-- Qualifying gaps fill the empty rows of their group in turn, or else overwrite the other rows.
WITH gaps AS (
    SELECT raw_material_id, po, list({gap: gap, eta: eta_po} ORDER BY gap_no) AS gaps
    FROM po_schedule_gaps
    WHERE qualifies
    GROUP BY raw_material_id, po
),
counted AS (
    SELECT *,
           count_if(delivery = 0) OVER (same_order ORDER BY row_no)::BIGINT AS empty_no,
           count_if(delivery = 0) OVER same_order AS empty_rows
    FROM purchase_order_extract
    WINDOW same_order AS (PARTITION BY raw_material_id, po)
),
applied AS (
    SELECT *, CASE WHEN delivery = 0 THEN gaps[empty_no]
                   WHEN len(gaps) > empty_rows THEN gaps[-1] END AS taken
    FROM counted
    LEFT JOIN gaps USING (raw_material_id, po)
)
SELECT raw_material_id, row_no, 'kept' AS action, po, delivery, eta, status
FROM applied
WHERE taken IS NULL
UNION ALL
SELECT raw_material_id, row_no, if(delivery = 0, 'filled', 'overwritten'),
       if(delivery = 0, po || ' (Simulation)', po),
       round(taken.gap * conversion_factor, 4)::DECIMAL(18, 4), taken.eta, 'OnTime'
FROM applied
WHERE taken IS NOT NULL

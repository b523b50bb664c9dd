-- Each order's worst line and the last delivery that it waits for.
WITH waits AS (
    SELECT serial_number, max(eta) AS last_eta, bool_or(eta IS NULL) AS undated
    FROM allocation_ledger
    WHERE tier = 'po'
    GROUP BY serial_number
),
per_order AS (
    SELECT serial_number, count(*) AS line_count, count(*) FILTER (pending > 0) AS short_lines,
           arg_min(status_pn, list_position(
               ['Material Needed', 'Late', 'Pending', 'On Track', 'On Hand'], status_pn
           )) AS worst
    FROM coverage_status
    GROUP BY serial_number
)
SELECT serial_number, line_count, short_lines, coalesce(worst, 'Complete') AS verdict,
       if(short_lines > 0 OR undated, NULL,
          greatest(last_eta, TIMESTAMP '2024-10-01 12:00:00')) AS ready_at
FROM per_order
LEFT JOIN waits USING (serial_number)

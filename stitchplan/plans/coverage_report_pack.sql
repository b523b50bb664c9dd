-- The non-zero cells of the seven reports.
SELECT * FROM report_cells WHERE quantity <> 0

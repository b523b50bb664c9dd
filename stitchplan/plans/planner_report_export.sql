-- The cells of the seven reports as text with two decimals, and their rows' positions.
SELECT report, row_label, column_label,
       if(
           report = 'shortage_aging',
           list_position(['Past Due', '0-7', '8-14', '15-30', '30+'], row_label),
           dense_rank() OVER (PARTITION BY report ORDER BY row_label)
       ) AS row_no,
       round(quantity, 2)::VARCHAR AS cell
FROM report_cells
QUALIFY cell <> '0.00'

-- The pieces that each short order's scarcest material allows.
WITH short AS (
    SELECT serial_number, make, raw_material_id,
           (sum(required + adjust) * 10000)::HUGEINT AS planned,
           (sum(greatest(pending, 0)) * 10000)::HUGEINT AS lack,
           if(planned > lack, (make * 10000)::HUGEINT * (planned - lack) // (planned * 10000), 0)
               AS pieces
    FROM coverage_run
    WHERE make > 0
    GROUP BY serial_number, make, raw_material_id
    HAVING lack > 0
)
SELECT serial_number, make, count(*) AS short_materials, min(pieces)::BIGINT AS buildable,
       first(raw_material_id ORDER BY pieces, raw_material_id) AS limiting_id
FROM short
GROUP BY serial_number, make

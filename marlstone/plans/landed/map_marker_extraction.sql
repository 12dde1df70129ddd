WITH found AS (
    SELECT file_id, line_no,
        regexp_extract_all(line_text, 'var marker_[0-9a-f]+ = L\.marker\(\[-?\d+(\.\d+)?, -?\d+(\.\d+)?\]') AS markers
    FROM landed_lines
    WHERE file_kind = 'map'
), statements AS (
    SELECT file_id, line_no, generate_subscripts(markers, 1)::INT AS occurrence, unnest(markers) AS marker FROM found
)
SELECT file_id, line_no, occurrence, regexp_extract(marker, '_(\w+) ', 1) AS marker_id,
    regexp_extract(marker, '\[(.*),', 1)::DOUBLE AS latitude, regexp_extract(marker, ', (.*)\]', 1)::DOUBLE AS longitude
FROM statements

WITH judged AS (
    SELECT file_id, line_no, string_split(line_text, ' ') AS fields,
        CASE
            WHEN len(fields) <> 51 THEN 'field_count'
            WHEN list_bool_and([regexp_full_match(x, '-?\d+(\.\d+)?([eE][-+]?\d+)?') FOR x IN fields[2:]]) THEN 'loaded'
            ELSE 'bad_value'
        END AS outcome
    FROM landed_lines
    WHERE file_kind = 'vectors' AND line_no > 1 AND line_text <> ''
)
SELECT file_id, line_no, fields[1] AS word, regexp_full_match(fields[1], '\pL+') AS is_alphabetic, outcome,
    CASE WHEN outcome = 'loaded' THEN fields[2:]::FLOAT[] END AS embedding
FROM judged

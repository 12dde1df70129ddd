WITH judged AS (
    SELECT file_id, line_no, string_split(line_text, chr(9)) AS fields,
        CASE
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN regexp_full_match(fields[1], '\d{1,18}') AND regexp_full_match(fields[2], '\d{1,18}')
                AND regexp_full_match(fields[3], '(\d(\.\d+)?)?') AND regexp_full_match(fields[4], '\d{0,18}')
                THEN 'loaded'
            ELSE 'bad_value'
        END AS outcome
    FROM landed_lines
    WHERE file_kind = 'ratings' AND line_text <> ''
)
SELECT file_id, line_no, outcome, kept[1]::BIGINT AS user_id, kept[2]::BIGINT AS item_id,
    nullif(kept[3], '')::DOUBLE AS rating, nullif(kept[4], '')::BIGINT AS rated_at
FROM (SELECT *, CASE WHEN outcome = 'loaded' THEN fields END AS kept FROM judged)

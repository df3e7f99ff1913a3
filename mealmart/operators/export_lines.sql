-- The data lines of the three exports with their fields, and why each bad one cannot be loaded.
WITH lines AS (
    SELECT 'customer_csv' AS source_table, [NULL, 255, 255, 50, 500, NULL] AS widths, *
    FROM customer_csv
    UNION ALL SELECT 'restaurant_csv', [NULL, 255, 100, 500, NULL], * FROM restaurant_csv
    UNION ALL SELECT 'rider_csv', [NULL, 255, 50, 50, 50, NULL], * FROM rider_csv
),
cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^",])*),', 1) AS pieces
    FROM lines
    WHERE line_no <> 1 AND line_text <> ''
),
unquoted AS (
    SELECT *,
           len(pieces) = len(widths) AND array_to_string(pieces, ',') = line_text AS well_shaped,
           [nullif(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), '')
            FOR piece IN pieces] AS fields
    FROM cut
)
SELECT source_table, file_name, line_no, line_text, fields, widths,
       CASE WHEN NOT well_shaped THEN 'bad_shape'
            WHEN try_cast(regexp_extract(fields[1], '^[+-]?\d+$') AS BIGINT) IS NULL THEN 'bad_id'
            WHEN fields[-1] IS NOT NULL AND if(
                source_table = 'customer_csv',
                try_cast(regexp_extract(fields[-1], '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL,
                try_cast(regexp_extract(fields[-1], '^[-+.\deE]+$') AS DECIMAL(3, 1)) IS NULL
            ) THEN 'bad_value'
            WHEN list_bool_or([length(fields[i]) > widths[i] FOR i IN range(1, len(widths))])
            THEN 'too_long' END AS reason
FROM unquoted

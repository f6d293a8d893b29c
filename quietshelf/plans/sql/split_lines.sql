-- Every non-empty delivered line with its fields and its file's header.
WITH decoded AS (
    SELECT *, if(file_kind = 'catalog', ',', ';') AS separator,
        CASE
            WHEN file_kind = 'catalog' THEN try(decode(line_bytes))
            ELSE array_to_string(
                [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(line_bytes), '..')],
                ''
            )
        END AS line
    FROM file_lines
    WHERE octet_length(line_bytes) > 0
), split AS (
    SELECT line_id, file_kind, file_name,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(
                line || separator, '("(?:[^"]|"")*"|[^' || separator || ']*)' || separator, 1
            )
        ] AS fields
    FROM decoded
)
SELECT *,
    line_id = min(line_id) OVER file AS is_header,
    arg_min([{{strip name}} FOR name IN fields], line_id) OVER file AS header
FROM split
WINDOW file AS (PARTITION BY file_kind, file_name)

WITH raw AS (
    SELECT line_id,
        try_cast(regexp_extract({{field 'User-ID'}}, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS user_id,
        {{field 'Location'}} AS location,
        {{field 'Age'}} AS age
    FROM {{loaded_lines}}
    WHERE file_kind = 'readers'
)
SELECT * FROM {{described_readers}}

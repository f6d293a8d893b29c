-- The data lines that fit their header, with the null tokens replaced.
SELECT line_id, file_kind, header,
    [
        CASE WHEN field NOT IN (
            '', 'NULL', 'null', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN field END
        FOR field IN fields
    ] AS fields
FROM {{split_lines}}
WHERE NOT is_header AND len(fields) <= len(header)

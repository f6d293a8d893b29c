WITH RECURSIVE records AS (
    SELECT *, row_number() OVER (ORDER BY source_name, source_order) AS id FROM {{book_record_keys}}
), keys AS (
    SELECT id, unnest(list_append(editions, name)) AS key FROM records
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM keys a JOIN keys b USING (key)
), reach (id, other) AS (
    SELECT id, id FROM records
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
), works AS (
    SELECT id, min(other) AS first_id, count(*) AS work_size FROM reach GROUP BY id
)
SELECT r.source_name, r.source_order, f.source_name AS work_source, f.source_order AS work_order,
    work_size
FROM works
JOIN records r ON works.id = r.id
JOIN records f ON works.first_id = f.id

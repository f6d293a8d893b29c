WITH raw AS (SELECT user_id, location, age FROM readers)
SELECT * FROM {{described_readers}}

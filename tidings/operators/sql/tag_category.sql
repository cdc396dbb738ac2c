-- Each keyed record with its category set to the pair's key.
SELECT record.post_id AS post_id, record.text AS text,
       CASE WHEN record IS NULL THEN NULL ELSE key END AS category,
       record.score AS score
FROM keyed_records

-- Each abbreviation file as key -> value, the last line for a key winning.
WITH l AS (
  SELECT lexicon, line_no, regexp_replace(line, '\r$', '') AS line FROM abbreviation_lines
), f AS (
  SELECT lexicon, line_no,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),', 1) AS k_raw,
         regexp_extract(line, '^(?:"(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)', 1) AS v_raw
  FROM l
  WHERE regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^",][^,]*|),')
), u AS (
  SELECT lexicon, line_no,
         CASE WHEN k_raw LIKE '"%' THEN replace(k_raw[2:-2], '""', '"') ELSE k_raw END AS k,
         CASE WHEN v_raw LIKE '"%' THEN replace(v_raw[2:-2], '""', '"') ELSE v_raw END AS v
  FROM f
)
SELECT lexicon,
       regexp_replace(k, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g') AS key,
       arg_max(v, line_no) AS value
FROM u GROUP BY 1, 2

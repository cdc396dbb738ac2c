-- Post text with each token that is an abbreviation key replaced by its expansion.
WITH per_file AS (
  WITH l AS (
    SELECT lexicon, line_no, regexp_replace(line, '\r$', '') AS line FROM abbreviation_lines
  ), f AS (
    SELECT lexicon, line_no,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),', 1) AS k_raw,
           regexp_extract(line, '^(?:"(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)', 1) AS v_raw
    FROM l
    WHERE regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^",]*),')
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
), lex AS (
  SELECT key AS k, arg_min(value, (CASE lexicon WHEN 'Common' THEN 0 WHEN 'Financial' THEN 1 ELSE 2 END, lexicon)) AS v
  FROM per_file GROUP BY key
), t AS (
  SELECT doc_id, text, regexp_extract_all(text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS toks FROM stored_posts
), u AS (
  SELECT doc_id, toks[pos] AS tok, pos FROM t, range(1, len(toks) + 1) r(pos) WHERE toks IS NOT NULL
), joined AS (
  SELECT u.doc_id, string_agg(coalesce(lex.v, u.tok), ' ' ORDER BY u.pos) AS text
  FROM u LEFT JOIN lex ON lex.k = u.tok GROUP BY u.doc_id
)
SELECT t.doc_id, CASE WHEN t.text IS NULL THEN NULL ELSE coalesce(joined.text, '') END AS text
FROM t LEFT JOIN joined ON joined.doc_id = t.doc_id

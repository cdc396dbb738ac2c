-- Post text with each token that is a contraction spelling replaced by its expansion.
WITH spelled AS (
  SELECT phrase AS origin, phrase, expansion, 0 AS kind FROM contractions
  UNION ALL
  SELECT phrase, replace(phrase, '’', ''''), expansion, 1 FROM contractions
  UNION ALL
  SELECT phrase, upper(left(phrase, 1)) || substr(phrase, 2), upper(left(expansion, 1)) || substr(expansion, 2), 1 FROM contractions
  UNION ALL
  SELECT phrase, upper(left(replace(phrase, '’', ''''), 1)) || substr(replace(phrase, '’', ''''), 2),
         upper(left(expansion, 1)) || substr(expansion, 2), 1 FROM contractions
), lex AS (
  SELECT phrase AS k, arg_min(expansion, (kind, origin)) AS v FROM spelled GROUP BY phrase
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

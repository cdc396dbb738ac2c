-- Contractions with straight-apostrophe and sentence-case spellings added.
WITH spelled AS (
  SELECT phrase AS origin, phrase, expansion, 0 AS kind, 0 AS place FROM contractions
  UNION ALL
  SELECT phrase, replace(phrase, '’', ''''), expansion, 1, 1 FROM contractions
  UNION ALL
  SELECT phrase, upper(left(phrase, 1)) || substr(phrase, 2), upper(left(expansion, 1)) || substr(expansion, 2), 1, 2 FROM contractions
  UNION ALL
  SELECT phrase, upper(left(replace(phrase, '’', ''''), 1)) || substr(replace(phrase, '’', ''''), 2),
         upper(left(expansion, 1)) || substr(expansion, 2), 1, 3 FROM contractions
)
SELECT phrase, arg_min(expansion, (kind, origin, place)) AS expansion
FROM spelled GROUP BY phrase

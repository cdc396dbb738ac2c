-- Emoticon faces in both hyphen spellings, each with its underscored label.
WITH spelled AS (
  SELECT face, 0 AS kind, label, line FROM emoticons
  UNION ALL SELECT replace(face, '‑', '-'), 1, label, line FROM emoticons
  UNION ALL SELECT replace(face, '-', '‑'), 1, label, line FROM emoticons
), best AS (
  SELECT face, arg_min(label, (kind, line)) AS label, arg_min(line, (kind, line)) AS line
  FROM spelled GROUP BY face
)
SELECT face,
       regexp_replace(
         regexp_replace(replace(label, ',', ''), '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g'),
         '[\t-\r\x1c-\x20\x{85}\p{Z}]+', '_', 'g') AS label,
       line
FROM best

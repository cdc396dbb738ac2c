-- Post text with each emoji sequence named in the lexicon replaced by its label.
-- A sequence is a flag pair, a keycap, or up to seven pictograph units joined by
-- U+200D; the final "." alternative lets a single character that the lexicon
-- lists (such as the copyright sign) be looked up too.
WITH inv AS (
  SELECT symbol, arg_max(name, line) AS name FROM emoji_names GROUP BY symbol
), lab AS (
  SELECT symbol,
         regexp_replace(
           regexp_replace(regexp_replace(name, '[:,]', '', 'g'), '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g'),
           '[\t-\r\x1c-\x20\x{85}\p{Z}]+', '_', 'g') AS label
  FROM inv
), m AS (
  SELECT map(list(symbol), list(label)) AS labels FROM lab
), p AS (
  SELECT doc_id, text,
         regexp_split_to_array(text, '[\x{1F1E6}-\x{1F1FF}]{2}|[#*0-9]\x{FE0F}?\x{20E3}|[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B05}-\x{2B55}\x{231A}\x{231B}\x{23E9}-\x{23FA}\x{24C2}][\x{FE0F}\x{1F3FB}-\x{1F3FF}]?(?:\x{200D}[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B05}-\x{2B55}\x{231A}\x{231B}\x{23E9}-\x{23FA}\x{24C2}][\x{FE0F}\x{1F3FB}-\x{1F3FF}]?){0,6}|.') AS pieces,
         regexp_extract_all(text, '[\x{1F1E6}-\x{1F1FF}]{2}|[#*0-9]\x{FE0F}?\x{20E3}|[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B05}-\x{2B55}\x{231A}\x{231B}\x{23E9}-\x{23FA}\x{24C2}][\x{FE0F}\x{1F3FB}-\x{1F3FF}]?(?:\x{200D}[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B05}-\x{2B55}\x{231A}\x{231B}\x{23E9}-\x{23FA}\x{24C2}][\x{FE0F}\x{1F3FB}-\x{1F3FF}]?){0,6}|.') AS found
  FROM stored_posts
)
SELECT doc_id,
       CASE WHEN text IS NULL THEN NULL ELSE
         array_to_string(list_transform(pieces, lambda piece, i:
           piece || coalesce(coalesce(map_extract_value(labels, found[i]), found[i]), '')), '')
       END AS text
FROM p, m

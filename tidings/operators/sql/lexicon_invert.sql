-- Emoji symbol -> name and underscored label; the last listed name wins.
WITH s AS (SELECT symbol, arg_max(name, line) AS name FROM emoji_names GROUP BY symbol)
SELECT symbol, name,
       regexp_replace(
         regexp_replace(regexp_replace(name, '[:,]', '', 'g'), '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g'),
         '[\t-\r\x1c-\x20\x{85}\p{Z}]+', '_', 'g') AS label
FROM s

-- Post text with each web address replaced by one space.
SELECT doc_id,
       regexp_replace(text, '(?:https?://|www\.)[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.[^\t-\r\x1c-\x20\x{85}\p{Z}]{2,}', ' ', 'g') AS text
FROM stored_posts

-- Each post's whitespace-separated tokens, in order.
SELECT doc_id, regexp_extract_all(text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS tokens
FROM stored_posts

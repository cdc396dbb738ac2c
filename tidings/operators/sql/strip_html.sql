-- Post text with each HTML tag replaced by one space.
SELECT doc_id, regexp_replace(text, '<[^>\n]*>', ' ', 'g') AS text
FROM stored_posts

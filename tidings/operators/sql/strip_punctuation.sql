-- Post text without the 32 ASCII punctuation characters.
SELECT doc_id, regexp_replace(text, '[[:punct:]]', '', 'g') AS text
FROM stored_posts

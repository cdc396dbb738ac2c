-- Post text with runs of U+0020 collapsed to one.
SELECT doc_id, regexp_replace(text, ' {2,}', ' ', 'g') AS text
FROM stored_posts

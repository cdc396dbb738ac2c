-- Post text with each hashtag replaced by one space.
SELECT doc_id, regexp_replace(text, '#[\p{L}\p{N}_]+', ' ', 'g') AS text
FROM stored_posts

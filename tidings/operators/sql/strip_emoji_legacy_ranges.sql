-- Post text with each run from the older six emoji ranges replaced by one space.
SELECT doc_id,
       regexp_replace(text,
         '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}\x{2702}-\x{27B0}\x{24C2}-\x{1F251}]+',
         ' ', 'g') AS text
FROM stored_posts

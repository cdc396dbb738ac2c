-- Post text in lower case under the full Unicode mapping: U+0130 becomes i and
-- U+0307, and a capital sigma ending a word becomes the final sigma.
SELECT doc_id,
       lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS text
FROM stored_posts

-- Post text with each run of emoji pictographs replaced by one space.
SELECT doc_id,
       regexp_replace(text,
         '[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B05}-\x{2B55}\x{231A}\x{231B}\x{23E9}-\x{23FA}\x{24C2}][\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B05}-\x{2B55}\x{231A}\x{231B}\x{23E9}-\x{23FA}\x{24C2}\x{FE0F}\x{200D}]*',
         ' ', 'g') AS text
FROM stored_posts

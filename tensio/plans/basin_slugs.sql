-- File-safe slug of each basin: accents stripped, other characters to '_', edges trimmed.
SELECT basin,
       regexp_replace(regexp_replace(strip_accents(basin), '[^A-Za-z0-9_-]+', '_', 'g'),
                      '^_+|_+$', '', 'g') AS slug
FROM (SELECT DISTINCT basin FROM sector_ref)

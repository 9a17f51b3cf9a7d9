-- Repaired request rows of years without a capacity sheet, null year included, zero places.
WITH f AS (
    SELECT row_no,
           last_value(residence IGNORE NULLS) OVER (
               ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS residence,
           year, sector, round_label, student, tier
    FROM request_rows
), w AS (
    SELECT f.* FROM f
    WHERE f.residence IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM site_closures c
                      WHERE c.residence = f.residence AND c.year = f.year)
)
SELECT row_no, year, 0.0::DOUBLE AS places_r1, 0.0::DOUBLE AS places_r2,
       0.0::DOUBLE AS places_r3, 0.0::DOUBLE AS places_r4, 0.0::DOUBLE AS places_total,
       0.0::DOUBLE AS places_compl
FROM w
WHERE year IS NULL OR year NOT IN (SELECT DISTINCT sheet_year FROM capacity_rows)

-- Request rows with residence filled down in row_no order, unnamed and closed rows dropped.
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
SELECT row_no, residence, year, sector, round_label, student, tier FROM w

-- Request rows kept and dropped by the repair, per reason.
WITH f AS (
    SELECT row_no, year,
           last_value(residence IGNORE NULLS) OVER (
               ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS residence
    FROM request_rows
)
SELECT CASE WHEN residence IS NULL THEN 'no_residence'
            WHEN EXISTS (SELECT 1 FROM site_closures c
                         WHERE c.residence = f.residence AND c.year = f.year)
                THEN 'closed_residence_year'
            ELSE 'kept' END AS reason,
       count(*)::BIGINT AS rows
FROM f GROUP BY 1

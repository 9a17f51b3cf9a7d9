-- Share of each tier among the default year's students, with display order.
WITH sel AS (
    SELECT * FROM allocation_facts
    WHERE year = (SELECT min(year) FROM allocation_facts) AND sector IS NOT NULL
), best AS (
    SELECT student, sector, tier
    FROM (SELECT student, sector, tier,
                 row_number() OVER (PARTITION BY student
                                    ORDER BY TRY_CAST(tier AS DOUBLE) DESC NULLS LAST, sector, tier)
                     AS rk
          FROM sel WHERE student IS NOT NULL AND tier IS NOT NULL)
    WHERE rk = 1
), counts AS (
    SELECT sector, tier, count(*) AS students FROM best GROUP BY sector, tier
), dist AS (
    SELECT sector, count(DISTINCT student) AS n FROM sel WHERE student IS NOT NULL GROUP BY sector
), ns AS (
    SELECT c.sector, greatest(coalesce(max(d.n), 0) - sum(c.students), 0) AS students
    FROM counts c LEFT JOIN dist d ON c.sector = d.sector
    GROUP BY c.sector
), per_tier AS (
    SELECT tier, sum(students) AS students FROM counts GROUP BY tier
    UNION ALL
    SELECT 'Non-boursiers', sum(students) FROM ns
), kept AS (
    SELECT tier, students,
           CASE tier WHEN '0 Bis' THEN 1 WHEN '1' THEN 2 WHEN '2' THEN 3 WHEN '3' THEN 4
                     WHEN '4' THEN 5 WHEN '5' THEN 6 WHEN '6' THEN 7 WHEN '7' THEN 8
                     WHEN 'Non-boursiers' THEN 9 WHEN 'Hors Barème' THEN 10 END AS fixed
    FROM per_tier WHERE students > 0
)
SELECT tier, students::BIGINT AS students,
       round(CAST(students::DOUBLE / NULLIF(sum(students) OVER (), 0) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 1)::DOUBLE AS pct,
       coalesce(fixed, 10 + dense_rank() OVER (PARTITION BY fixed IS NULL ORDER BY tier))::INTEGER
           AS ord
FROM kept

-- Students per sector and tier of the default year, long form, with non_scholar, total and Total.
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
), grid AS (
    SELECT s.sector, t.tier
    FROM (SELECT DISTINCT sector FROM counts) s CROSS JOIN (SELECT DISTINCT tier FROM counts) t
), filled AS (
    SELECT g.sector, g.tier, coalesce(c.students, 0) AS students
    FROM grid g LEFT JOIN counts c ON g.sector = c.sector AND g.tier = c.tier
), dist AS (
    SELECT sector, count(DISTINCT student) AS n FROM sel WHERE student IS NOT NULL GROUP BY sector
), ns AS (
    SELECT f.sector, 'non_scholar' AS tier,
           greatest(coalesce(max(d.n), 0) - sum(f.students), 0) AS students
    FROM filled f LEFT JOIN dist d ON f.sector = d.sector
    GROUP BY f.sector
), body AS (
    SELECT sector, tier, students FROM filled
    UNION ALL SELECT sector, tier, students FROM ns
), body2 AS (
    SELECT sector, tier, students FROM body
    UNION ALL SELECT sector, 'total', sum(students) FROM body GROUP BY sector
)
SELECT sector, tier, students::BIGINT AS students FROM body2
UNION ALL
SELECT 'Total', tier, sum(students)::BIGINT FROM body2 GROUP BY tier

-- Each student of the default year once, with the highest numeric tier and its sector.
SELECT student, sector, tier
FROM (SELECT student, sector, tier,
             row_number() OVER (PARTITION BY student
                                ORDER BY TRY_CAST(tier AS DOUBLE) DESC NULLS LAST, sector, tier) AS rk
      FROM allocation_facts
      WHERE year = (SELECT min(year) FROM allocation_facts)
        AND sector IS NOT NULL AND student IS NOT NULL AND tier IS NOT NULL)
WHERE rk = 1

-- Sectors of the default year with student rows that have a places total, and their students.
SELECT sector, count(DISTINCT student)::BIGINT AS n_students
FROM allocation_facts
WHERE year = (SELECT min(year) FROM allocation_facts)
  AND sector IS NOT NULL AND student IS NOT NULL AND places_total IS NOT NULL
GROUP BY sector

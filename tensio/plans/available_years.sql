-- Distinct non-null years; the smallest is the default.
SELECT year, year = min(year) OVER () AS is_default
FROM (SELECT DISTINCT year FROM allocation_facts WHERE year IS NOT NULL)

-- Demand and pressure of each residence in the year after the last, from the median slope of past years.
WITH base AS (
    SELECT * FROM allocation_facts
    WHERE year IS NOT NULL AND sector IS NOT NULL AND residence IS NOT NULL
), d AS (
    SELECT year, sector, residence, count(DISTINCT student)::DOUBLE AS d
    FROM base WHERE student IS NOT NULL GROUP BY ALL
), s AS (
    SELECT a.sector, a.residence, median((b.d - a.d) / (b.year - a.year)) AS slope
    FROM d a JOIN d b ON a.sector = b.sector AND a.residence = b.residence AND a.year < b.year
    GROUP BY ALL
), l AS (
    SELECT d.sector, d.residence, coalesce(any_value(s.slope), 0) AS slope,
           median(d.d - coalesce(s.slope, 0) * d.year) AS level
    FROM d LEFT JOIN s USING (sector, residence) GROUP BY ALL
), o AS (
    SELECT sector, residence, min(d - level - slope * year) AS low, max(d - level - slope * year) AS high
    FROM d JOIN l USING (sector, residence) GROUP BY ALL
), p AS (
    SELECT sector, residence, max_by(places, year) AS places
    FROM (SELECT year, sector, residence, sum(places_total) AS places
          FROM (SELECT DISTINCT year, sector, residence, places_total FROM base) GROUP BY ALL)
    JOIN d USING (year, sector, residence) WHERE places > 0 GROUP BY ALL
), e AS (
    SELECT l.sector, l.residence, y.year, level + slope * y.year AS line, low, high, places
    FROM l JOIN o USING (sector, residence) LEFT JOIN p USING (sector, residence),
         (SELECT max(year) + 1 AS year FROM d) y
)
SELECT sector, residence, year::INTEGER AS year, round(greatest(line, 0), 6) AS demand_expected,
       round(greatest(line + low, 0), 6) AS demand_low, round(greatest(line + high, 0), 6) AS demand_high,
       places, round(greatest(line, 0), 6) / places AS tension_expected
FROM e

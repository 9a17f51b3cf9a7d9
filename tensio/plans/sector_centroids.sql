-- Mean coordinates of the fact rows per (year, sector).
SELECT year, sector, avg(lat)::DOUBLE AS lat, avg(lon)::DOUBLE AS lon
FROM allocation_facts
WHERE sector IS NOT NULL
GROUP BY year, sector

-- Fact rows of the default (smallest) year whose sector matches a sector of sector_ref, any case.
SELECT fact_id, year, sector
FROM allocation_facts
WHERE year = (SELECT min(year) FROM allocation_facts)
  AND lower(sector) IN (SELECT lower(sector) FROM sector_ref)

-- Fact rows whose tier is set and is neither '' nor 'Hors Barème'.
SELECT fact_id, tier FROM allocation_facts
WHERE tier IS NOT NULL AND tier NOT IN ('', 'Hors Barème')

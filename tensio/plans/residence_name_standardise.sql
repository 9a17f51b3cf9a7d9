-- Canonical residence name of every distinct raw name of the capacity and stock sheets.
WITH raw AS (
    SELECT residence AS raw_name FROM capacity_rows WHERE residence IS NOT NULL
    UNION
    SELECT residence FROM stock_rows WHERE residence IS NOT NULL
)
SELECT raw_name, coalesce((SELECT min(CASE WHEN a.kind = 'Cite' THEN 'Cité ' ELSE 'Résidence ' END || a.base_name)
                     FROM site_aliases a WHERE a.alias = raw.raw_name), 'Résidence ' || raw.raw_name) AS residence FROM raw

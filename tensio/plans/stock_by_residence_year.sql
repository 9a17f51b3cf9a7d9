-- Cleaned housing stock: numeric columns summed per raw residence and year, name standardised.
WITH sk AS (
    SELECT residence AS raw_name, year,
           coalesce(sum(housing_units), 0)::DOUBLE AS housing_units,
           coalesce(sum(studio_units), 0)::DOUBLE AS studio_units,
           coalesce(sum(shared_units), 0)::DOUBLE AS shared_units,
           coalesce(sum(adapted_units), 0)::DOUBLE AS adapted_units
    FROM stock_rows
    WHERE residence IS NOT NULL AND housing_units IS NOT NULL AND residence <> 'TOTAL'
    GROUP BY residence, year
), stock AS (
    SELECT raw_name, year, coalesce((SELECT min(CASE WHEN a.kind = 'Cite' THEN 'Cité ' ELSE 'Résidence ' END || a.base_name)
                     FROM site_aliases a WHERE a.alias = sk.raw_name), 'Résidence ' || sk.raw_name) AS residence,
           housing_units, studio_units, shared_units, adapted_units
    FROM sk
)
SELECT raw_name, year, residence, housing_units, studio_units, shared_units, adapted_units
FROM stock

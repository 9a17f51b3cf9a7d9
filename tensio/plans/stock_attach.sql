-- Repaired request rows with housing stock by exact (residence, year), null year matching.
WITH f AS (
    SELECT row_no,
           last_value(residence IGNORE NULLS) OVER (
               ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS residence,
           year, sector, round_label, student, tier
    FROM request_rows
), w AS (
    SELECT f.* FROM f
    WHERE f.residence IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM site_closures c
                      WHERE c.residence = f.residence AND c.year = f.year)
), sk AS (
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
SELECT w.row_no, w.residence, w.year, stock.housing_units
FROM w LEFT JOIN stock
  ON w.residence = stock.residence AND w.year IS NOT DISTINCT FROM stock.year

-- Per capacity sheet and raw residence name, the sum of every numeric column.
WITH sf AS (
    SELECT sheet_year, row_no,
           last_value(residence IGNORE NULLS) OVER (
               PARTITION BY sheet_year ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raw_name,
           tour_21_22, reservations1, reservations2, reservations3, reservations4, phase_c,
           waiting_list
    FROM capacity_rows
), sg AS (
    SELECT sheet_year, raw_name,
           coalesce(sum(tour_21_22), 0)::DOUBLE AS tour_21_22,
           coalesce(sum(reservations1), 0)::DOUBLE AS reservations1,
           coalesce(sum(reservations2), 0)::DOUBLE AS reservations2,
           coalesce(sum(reservations3), 0)::DOUBLE AS reservations3,
           coalesce(sum(reservations4), 0)::DOUBLE AS reservations4,
           coalesce(sum(phase_c), 0)::DOUBLE AS phase_c,
           coalesce(sum(waiting_list), 0)::DOUBLE AS waiting_list
    FROM sf WHERE raw_name IS NOT NULL AND raw_name <> 'TOTAL'
    GROUP BY sheet_year, raw_name
), sheets AS (
    SELECT sheet_year, raw_name, coalesce((SELECT min(CASE WHEN a.kind = 'Cite' THEN 'Cité ' ELSE 'Résidence ' END || a.base_name)
                     FROM site_aliases a WHERE a.alias = sg.raw_name), 'Résidence ' || sg.raw_name) AS residence,
           tour_21_22, reservations1, reservations2, reservations3, reservations4, phase_c,
           waiting_list
    FROM sg
), st AS (
    SELECT * FROM sheets
    WHERE NOT EXISTS (SELECT 1 FROM site_closures c
                      WHERE c.residence = sheets.residence AND c.year = sheets.sheet_year)
)
SELECT sheet_year, raw_name, residence, tour_21_22, reservations1, reservations2,
       reservations3, reservations4, phase_c, waiting_list
FROM st

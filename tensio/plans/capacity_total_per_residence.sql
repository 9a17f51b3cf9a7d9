-- Total places per (year, residence) for the four-round sheets 2022-2024.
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
), sf AS (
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
),
rl AS (
    SELECT row_no, residence, year,
           CASE round_label
               WHEN 'Sous-Phase 1' THEN 'Tour 1' WHEN 'Sous-Phase 2' THEN 'Tour 2'
               WHEN 'Sous-Phase 3' THEN 'Tour 3' WHEN 'Sous-Phase 4' THEN 'Tour 4'
               WHEN '2024 sous-phase 1' THEN 'Tour 1' WHEN '2024 sous-phase 2' THEN 'Tour 2'
               WHEN '2024 sous-phase 3' THEN 'Tour 3' WHEN '2024 sous-phase 4' THEN 'Tour 4'
               WHEN 'Tour Unique 2021' THEN 'Tour 1'
               ELSE round_label END AS round_label
    FROM w WHERE year IN (2022, 2023, 2024)
), j AS (
    SELECT rl.year, rl.residence,
           CASE WHEN rl.round_label = 'Tour 1' AND st.reservations1 IS NOT NULL
                THEN st.reservations1 ELSE 0 END AS r1,
           CASE WHEN rl.round_label = 'Tour 2' AND st.reservations2 IS NOT NULL
                THEN st.reservations2 ELSE 0 END AS r2,
           CASE WHEN rl.round_label = 'Tour 3' AND st.reservations3 IS NOT NULL
                THEN st.reservations3 ELSE 0 END AS r3,
           CASE WHEN rl.round_label = 'Tour 4' AND st.reservations4 IS NOT NULL
                THEN st.reservations4 ELSE 0 END AS r4,
           st.phase_c AS pc
    FROM rl LEFT JOIN st ON rl.residence = st.residence AND rl.year = st.sheet_year
), m AS (
    SELECT year, residence, max(r1) AS m1, max(r2) AS m2, max(r3) AS m3, max(r4) AS m4,
           max(pc) AS m5
    FROM j GROUP BY year, residence
)
SELECT year, residence,
       CASE WHEN m1 IS NULL AND m2 IS NULL AND m3 IS NULL AND m4 IS NULL AND m5 IS NULL THEN NULL
            ELSE coalesce(m1, 0) + coalesce(m2, 0) + coalesce(m3, 0) + coalesce(m4, 0)
                 + coalesce(m5, 0) END::DOUBLE AS places_total
FROM m

-- Places attached to each repaired request row (round label recoded), by the rule of its
-- year: the single-round year 2021 takes the first-round places and phase C of the
-- residence's sheet rows (0 without a match); all other sheets have four rounds and take
-- reservations k on rows labelled 'Tour k' (else 0), phase C (null without a match) and
-- the residence-year total of the maxima; a year without its sheet, or a null year,
-- gets 0 everywhere. A residence matching two sheet rows yields two rows.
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
    FROM w
), tagged AS (
    SELECT rl.*,
           coalesce(rl.year IS NOT NULL
                    AND rl.year IN (SELECT sheet_year FROM capacity_rows
                                    WHERE sheet_year IS NOT NULL), false) AS handled
    FROM rl
), single AS (
    SELECT t.row_no, t.year, t.residence, t.round_label,
           coalesce(s.tour_21_22, 0)::DOUBLE AS places_r1, 0.0::DOUBLE AS places_r2,
           0.0::DOUBLE AS places_r3, 0.0::DOUBLE AS places_r4,
           coalesce(s.tour_21_22, 0)::DOUBLE AS places_total,
           coalesce(s.phase_c, 0)::DOUBLE AS places_compl
    FROM tagged t
    LEFT JOIN (SELECT * FROM st WHERE sheet_year = 2021) s ON t.residence = s.residence
    WHERE t.handled AND t.year = 2021
), j AS (
    SELECT t.row_no, t.year, t.residence, t.round_label,
           CASE WHEN t.round_label = 'Tour 1' AND st.reservations1 IS NOT NULL
                THEN st.reservations1 ELSE 0 END AS r1,
           CASE WHEN t.round_label = 'Tour 2' AND st.reservations2 IS NOT NULL
                THEN st.reservations2 ELSE 0 END AS r2,
           CASE WHEN t.round_label = 'Tour 3' AND st.reservations3 IS NOT NULL
                THEN st.reservations3 ELSE 0 END AS r3,
           CASE WHEN t.round_label = 'Tour 4' AND st.reservations4 IS NOT NULL
                THEN st.reservations4 ELSE 0 END AS r4,
           st.phase_c AS pc
    FROM tagged t LEFT JOIN st ON t.residence = st.residence AND t.year = st.sheet_year
    WHERE t.handled AND t.year <> 2021
), m AS (
    SELECT year, residence,
           CASE WHEN max(r1) IS NULL AND max(r2) IS NULL AND max(r3) IS NULL
                     AND max(r4) IS NULL AND max(pc) IS NULL THEN NULL
                ELSE coalesce(max(r1), 0) + coalesce(max(r2), 0) + coalesce(max(r3), 0)
                     + coalesce(max(r4), 0) + coalesce(max(pc), 0) END AS total
    FROM j GROUP BY year, residence
), four AS (
    SELECT j.row_no, j.year, j.residence, j.round_label,
           j.r1::DOUBLE AS places_r1, j.r2::DOUBLE AS places_r2, j.r3::DOUBLE AS places_r3,
           j.r4::DOUBLE AS places_r4, m.total::DOUBLE AS places_total,
           j.pc::DOUBLE AS places_compl
    FROM j LEFT JOIN m ON j.year = m.year AND j.residence = m.residence
)
SELECT * FROM single
UNION ALL
SELECT * FROM four
UNION ALL
SELECT row_no, year, residence, round_label, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE,
       0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
FROM tagged WHERE NOT handled

-- The enriched wish table: each repaired request row with its current sector, normalised
-- round label, sector centroid, housing stock and renewals of its (residence, year) (null
-- year matching null year), and the places of its year's rule; one row per combination of
-- matches. Fact ids are 1, 2, ... in request order, the copies of one request row ordered
-- by their attached values. Then one capacity-only row per stock residence-year without
-- requests, with ids -1, -2, ... in (residence, year, stock, sector) order.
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
), s1 AS (
    SELECT row_no, residence, year, round_label, student, tier,
           coalesce((SELECT min(r.sector) FROM sector_rules r
                     WHERE r.rule_pass = 1 AND r.residence = w.residence), w.sector) AS sector
    FROM w
), s2 AS (
    SELECT row_no, residence, year, round_label, student, tier,
           coalesce((SELECT min(r.sector) FROM sector_rules r
                     WHERE r.rule_pass = 2 AND r.residence = s1.residence), s1.sector) AS sector
    FROM s1
), rec AS (
    SELECT row_no, residence, year, round_label, student, tier,
           coalesce((SELECT min(r.sector) FROM sector_rules r
                     WHERE r.rule_pass = 3 AND r.old_sector = s2.sector), s2.sector) AS sector
    FROM s2
), rec2 AS (
    SELECT row_no, residence, year, sector, student, tier,
           CASE round_label
               WHEN 'Sous-Phase 1' THEN 'Tour 1' WHEN 'Sous-Phase 2' THEN 'Tour 2'
               WHEN 'Sous-Phase 3' THEN 'Tour 3' WHEN 'Sous-Phase 4' THEN 'Tour 4'
               WHEN '2024 sous-phase 1' THEN 'Tour 1' WHEN '2024 sous-phase 2' THEN 'Tour 2'
               WHEN '2024 sous-phase 3' THEN 'Tour 3' WHEN '2024 sous-phase 4' THEN 'Tour 4'
               WHEN 'Tour Unique 2021' THEN 'Tour 1'
               ELSE round_label END AS round_label
    FROM rec
), dim AS (SELECT DISTINCT residence, sector FROM rec),
geo AS (SELECT sector, min(lat) AS lat, min(lon) AS lon FROM sector_ref GROUP BY sector),
sk AS (
    SELECT residence AS raw_name, year, coalesce(sum(housing_units), 0)::DOUBLE AS housing_units
    FROM stock_rows
    WHERE residence IS NOT NULL AND housing_units IS NOT NULL AND residence <> 'TOTAL'
    GROUP BY residence, year
), stock AS (
    SELECT raw_name, year, coalesce((SELECT min(CASE WHEN a.kind = 'Cite' THEN 'Cité ' ELSE 'Résidence ' END || a.base_name)
                     FROM site_aliases a WHERE a.alias = sk.raw_name), 'Résidence ' || sk.raw_name) AS residence,
           housing_units
    FROM sk
), rr AS (
    SELECT residence, TRY_CAST(TRY_CAST(trim(year) AS DOUBLE) AS INTEGER) AS year, status
    FROM renewal_rows
    WHERE residence IS NOT NULL AND residence <> 'TOTAL' AND year IS NOT NULL
), ren AS (
    SELECT rr.residence, rr.year, dim.sector,
           count(*) AS renewal_requests,
           count(*) FILTER (WHERE rr.status = 'Confirmée') AS renewals_confirmed
    FROM rr LEFT JOIN dim ON rr.residence = dim.residence
    GROUP BY rr.residence, rr.year, dim.sector
), rs AS (
    SELECT *, round(CAST(renewals_confirmed::DOUBLE / NULLIF(renewal_requests, 0) * 100
                         * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS acceptance_pct
    FROM ren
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
), tagged AS (
    SELECT rec2.row_no, rec2.residence, rec2.year, rec2.round_label,
           coalesce(rec2.year IN (2021, 2022, 2023, 2024)
                    AND rec2.year IN (SELECT sheet_year FROM capacity_rows
                                    WHERE sheet_year IS NOT NULL), false) AS handled
    FROM rec2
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
    WHERE t.handled AND t.year IN (2022, 2023, 2024)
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
), cap AS (
    SELECT * FROM single
    UNION ALL
    SELECT * FROM four
    UNION ALL
    SELECT row_no, year, residence, round_label, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0
    FROM tagged WHERE NOT handled
), enriched AS (
    SELECT r.row_no, r.year, r.sector, r.residence, r.student, r.round_label, r.tier,
           st.housing_units, c.places_r1, c.places_r2, c.places_r3, c.places_r4,
           c.places_total, c.places_compl, rs.renewal_requests::DOUBLE AS renewal_requests,
           rs.renewals_confirmed::DOUBLE AS renewals_confirmed, rs.acceptance_pct,
           g.lat, g.lon
    FROM rec2 r
    JOIN cap c ON c.row_no = r.row_no
    LEFT JOIN geo g ON r.sector = g.sector
    LEFT JOIN stock st ON r.residence = st.residence AND r.year IS NOT DISTINCT FROM st.year
    LEFT JOIN rs ON r.residence = rs.residence AND r.year IS NOT DISTINCT FROM rs.year
), keys AS (
    SELECT DISTINCT
           trim(regexp_replace(regexp_replace(residence, '[\r\n]', ' ', 'g'), '\s+', ' ', 'g'))
               AS residence,
           year, housing_units
    FROM stock
), missing AS (
    SELECT * FROM keys k
    WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.residence = k.residence
                                        AND w.year IS NOT DISTINCT FROM k.year)
), one AS (
    SELECT residence, CASE WHEN count(*) = 1 THEN min(sector) END AS sector
    FROM dim GROUP BY residence
), extra AS (
    SELECT m.residence, m.year, m.housing_units, one.sector, g.lat, g.lon
    FROM missing m LEFT JOIN one ON m.residence = one.residence
    LEFT JOIN geo g ON one.sector = g.sector
)
SELECT row_number() OVER (
           ORDER BY row_no, housing_units ASC NULLS LAST, sector ASC NULLS LAST,
                    renewal_requests ASC NULLS LAST, renewals_confirmed ASC NULLS LAST,
                    places_r1 ASC NULLS LAST, places_r2 ASC NULLS LAST,
                    places_r3 ASC NULLS LAST, places_r4 ASC NULLS LAST,
                    places_total ASC NULLS LAST, places_compl ASC NULLS LAST,
                    acceptance_pct ASC NULLS LAST)::BIGINT AS fact_id,
       year, sector, residence, student, round_label, tier, housing_units, places_r1,
       places_r2, places_r3, places_r4, places_total, places_compl, renewal_requests,
       renewals_confirmed, acceptance_pct, lat, lon
FROM enriched
UNION ALL
SELECT -row_number() OVER (
           ORDER BY residence ASC NULLS LAST, year ASC NULLS LAST,
                    housing_units ASC NULLS LAST, sector ASC NULLS LAST)::BIGINT AS fact_id,
       year, sector, residence, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, housing_units,
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, lat, lon
FROM extra

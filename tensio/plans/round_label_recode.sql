-- Round labels normalised to 'Tour k' and the round number.
WITH r AS (
    SELECT row_no,
           CASE round_label
               WHEN 'Sous-Phase 1' THEN 'Tour 1' WHEN 'Sous-Phase 2' THEN 'Tour 2'
               WHEN 'Sous-Phase 3' THEN 'Tour 3' WHEN 'Sous-Phase 4' THEN 'Tour 4'
               WHEN '2024 sous-phase 1' THEN 'Tour 1' WHEN '2024 sous-phase 2' THEN 'Tour 2'
               WHEN '2024 sous-phase 3' THEN 'Tour 3' WHEN '2024 sous-phase 4' THEN 'Tour 4'
               WHEN 'Tour Unique 2021' THEN 'Tour 1'
               ELSE round_label END AS round_label
    FROM request_rows
)
SELECT row_no, round_label,
       TRY_CAST(regexp_replace(round_label, '\D', '', 'g') AS INTEGER) AS round_no
FROM r

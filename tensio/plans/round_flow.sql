-- Students of each round and sector by the round and sector of their next request in the year.
WITH r AS (
    SELECT DISTINCT year, sector, student,
           TRY_CAST(regexp_replace(round_label, '\D', '', 'g') AS INTEGER) AS round_no
    FROM allocation_facts WHERE year IS NOT NULL AND sector IS NOT NULL AND student IS NOT NULL
), k AS (
    SELECT * FROM r WHERE round_no IS NOT NULL
), n AS (
    SELECT k.*, (SELECT min(o.round_no) FROM k o WHERE o.year = k.year AND o.student = k.student
                 AND o.round_no > k.round_no) AS next_round
    FROM k
)
SELECT n.year, n.round_no, n.sector, n.next_round, o.sector AS next_sector, count(*) AS students
FROM n LEFT JOIN k o ON o.year = n.year AND o.student = n.student AND o.round_no = n.next_round
GROUP BY ALL

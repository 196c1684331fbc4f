WITH different AS (
    SELECT *, count(*) AS copies, start_dt IS NOT NULL AND end_dt IS NOT NULL AS bounded
    FROM price_history GROUP BY ALL
), compared AS (
    SELECT *, CASE WHEN bounded AND name IS NOT NULL
                   THEN lag(end_dt) OVER chain + INTERVAL 1 SECOND END AS due
    FROM different
    WINDOW chain AS (PARTITION BY name, bounded ORDER BY start_dt, end_dt)
), counted AS (
    SELECT name, sum(copies)::BIGINT AS versions, sum(copies - 1)::BIGINT AS repeats,
           count(*) FILTER (NOT bounded) AS null_bounds,
           count(*) FILTER (start_dt > end_dt) AS inverted,
           count(*) FILTER (end_dt = TIMESTAMP '2999-12-31 23:59:59') AS open_rows,
           count(*) FILTER (start_dt < due) AS overlap_count,
           count(*) FILTER (start_dt > due) AS gap_count
    FROM compared GROUP BY name
)
SELECT *, name IS NOT NULL AND open_rows = 1
          AND repeats + null_bounds + overlap_count + gap_count = 0 AS sound
FROM counted

-- duplicate_visit_report: expected result over the input tables (DuckDB).
WITH g AS (SELECT *, COUNT(*) AS cnt FROM raw_visits GROUP BY ALL)
SELECT club_id, visit_id, SUM(cnt) AS n_rows, COUNT(*) AS n_distinct, COUNT(DISTINCT nomenklature_id) AS n_tickets,
       COUNT(DISTINCT slice_day) AS n_slices
FROM g GROUP BY club_id, visit_id HAVING SUM(cnt) > 1

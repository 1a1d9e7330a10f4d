-- visit_quality_daily: expected result over the input tables (DuckDB).
SELECT club_id, slice_day, COUNT(*) AS n_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_visits x WHERE x.club_id = r.club_id AND x.slice_day = r.slice_day)) AS exact_copies,
       COUNT(*) FILTER (WHERE duration_min <= 0 OR duration_min > 1000) AS bad_duration,
       COUNT(*) FILTER (WHERE duration_min IS NULL) AS null_duration,
       COUNT(*) FILTER (WHERE try_strptime(date_of_departure, '%d.%m.%Y %H:%M:%S') IS NULL) AS bad_departure,
       COUNT(*) FILTER (WHERE surname IS NULL OR name IS NULL) AS missing_name,
       COUNT(*) FILTER (WHERE lower(surname) LIKE '%тест%' OR lower(surname) LIKE '%test%') AS test_rows,
       COUNT(*) FILTER (WHERE CAST(try_strptime(date_of_arrival, '%d.%m.%Y %H:%M:%S') AS DATE) < slice_day) AS late_rows
FROM raw_visits r GROUP BY club_id, slice_day

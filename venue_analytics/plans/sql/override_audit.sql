-- override_audit: expected result over the input tables (DuckDB).
SELECT seq, club_id, visit_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM raw_visits r WHERE r.club_id = o.club_id AND r.visit_id = o.visit_id) THEN 'unknown_visit'
       WHEN EXISTS (SELECT 1 FROM visit_overrides x WHERE x.club_id = o.club_id AND x.visit_id = o.visit_id AND x.seq > o.seq) THEN 'superseded'
       ELSE 'applied' END AS status
FROM visit_overrides o

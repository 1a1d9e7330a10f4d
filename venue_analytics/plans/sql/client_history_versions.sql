-- client_history_versions: expected result over the input tables (DuckDB).
WITH rows_ AS (SELECT DISTINCT *, try_strptime(date_of_arrival, '%d.%m.%Y %H:%M:%S') AS arrival FROM raw_visits WHERE try_strptime(date_of_arrival, '%d.%m.%Y %H:%M:%S') IS NOT NULL),
o AS (SELECT *, lag({'a': surname, 'b': name, 'c': patronymic, 'd': birthday, 'e': email, 'f': sex, 'g': phone})
        OVER (PARTITION BY client_id ORDER BY arrival, visit_id, surname NULLS FIRST, name NULLS FIRST, patronymic NULLS FIRST, birthday NULLS FIRST, email NULLS FIRST, sex NULLS FIRST, phone NULLS FIRST) AS prev
      FROM rows_),
s AS (SELECT *, prev IS NULL OR prev IS DISTINCT FROM {'a': surname, 'b': name, 'c': patronymic, 'd': birthday, 'e': email, 'f': sex, 'g': phone} AS st FROM o),
v AS (SELECT *, SUM(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY client_id ORDER BY arrival, visit_id, surname NULLS FIRST, name NULLS FIRST, patronymic NULLS FIRST, birthday NULLS FIRST, email NULLS FIRST, sex NULLS FIRST, phone NULLS FIRST ROWS UNBOUNDED PRECEDING) AS version FROM s),
vs AS (SELECT client_id, CAST(version AS INTEGER) AS version, surname, name, patronymic, birthday, email, sex, phone, arrival AS valid_from FROM v WHERE st)
SELECT *, lead(valid_from) OVER (PARTITION BY client_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY client_id ORDER BY version) IS NULL AS is_current FROM vs

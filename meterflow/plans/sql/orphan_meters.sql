WITH
curve_ids AS (SELECT trim(ID) AS id, count(*) AS n FROM load_curves WHERE trim(ID) <> '' GROUP BY 1),
reading_ids AS (SELECT trim(meter_id) AS id, count(*) AS n FROM meter_readings WHERE trim(meter_id) <> '' GROUP BY 1),
known AS (SELECT DISTINCT trim(user_id) AS id FROM meter_customers)
SELECT coalesce(c.id, r.id) AS id, coalesce(c.n, 0) AS n_curve_rows, coalesce(r.n, 0) AS n_reading_rows
FROM curve_ids c FULL OUTER JOIN reading_ids r ON c.id = r.id
WHERE coalesce(c.id, r.id) NOT IN (SELECT id FROM known WHERE id IS NOT NULL)

WITH readings AS (
    SELECT trim(meter_id) AS meter,
           CASE WHEN regexp_full_match(split_part(trim(read_time), ' ', 1), '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}') THEN CAST(try_strptime(replace(split_part(trim(read_time), ' ', 1), '/', '-'), '%Y-%m-%d') AS DATE) END AS date,
           TRY_CAST(trim(reading) AS DECIMAL(28,10)) AS value
    FROM meter_readings
),
clean_readings AS (
    SELECT * FROM readings WHERE date IS NOT NULL AND value IS NOT NULL
),
means AS (
    SELECT date, CAST(sum(value) AS DOUBLE) / count(*) AS m FROM clean_readings GROUP BY date
),
deltas AS (
    SELECT date, m - lag(m) OVER (ORDER BY date) AS delta FROM means
),
d2 AS (
    SELECT date, delta, lag(delta) OVER (ORDER BY date) AS prev FROM deltas WHERE delta IS NOT NULL
)
SELECT date, delta, CASE WHEN 0.2 * delta > coalesce(prev, delta) THEN 'x' ELSE 'o' END AS flag
FROM d2 ORDER BY date

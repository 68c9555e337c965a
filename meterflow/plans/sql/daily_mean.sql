WITH readings AS (
    SELECT trim(meter_id) AS meter,
           CASE WHEN regexp_full_match(split_part(trim(read_time), ' ', 1), '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}') THEN CAST(try_strptime(replace(split_part(trim(read_time), ' ', 1), '/', '-'), '%Y-%m-%d') AS DATE) END AS date,
           TRY_CAST(trim(reading) AS DECIMAL(28,10)) AS value
    FROM meter_readings
),
clean_readings AS (
    SELECT * FROM readings WHERE date IS NOT NULL AND value IS NOT NULL
)
SELECT date, CAST(sum(value) AS DOUBLE) / count(*) AS mean_value, count(*) AS n
FROM clean_readings GROUP BY date

WITH readings AS (
    SELECT trim(meter_id) AS meter,
           CASE WHEN regexp_full_match(split_part(trim(read_time), ' ', 1), '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}') THEN CAST(try_strptime(replace(split_part(trim(read_time), ' ', 1), '/', '-'), '%Y-%m-%d') AS DATE) END AS date,
           TRY_CAST(trim(reading) AS DECIMAL(28,10)) AS value
    FROM meter_readings
),
clean_readings AS (
    SELECT * FROM readings WHERE date IS NOT NULL AND value IS NOT NULL
),
cleaned AS (
    SELECT DISTINCT
        nullif(nullif(regexp_replace(user_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS user_id,
        nullif(nullif(regexp_replace(user_no, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS user_no,
        nullif(nullif(regexp_replace(user_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS user_type,
        nullif(nullif(regexp_replace(supply_unit_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS supply_unit_id,
        nullif(nullif(regexp_replace(supply_unit_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS supply_unit_name,
        nullif(nullif(regexp_replace(community_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS community_id,
        nullif(nullif(regexp_replace(community_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS community_name
    FROM meter_customers
),
master AS (
    SELECT user_id,
        CASE WHEN count(DISTINCT user_no) + max(CASE WHEN user_no IS NULL THEN 1 ELSE 0 END) > 1 THEN NULL ELSE max(user_no) END AS user_no,
        CASE WHEN count(DISTINCT user_type) + max(CASE WHEN user_type IS NULL THEN 1 ELSE 0 END) > 1 THEN NULL ELSE max(user_type) END AS user_type,
        CASE WHEN count(DISTINCT supply_unit_id) + max(CASE WHEN supply_unit_id IS NULL THEN 1 ELSE 0 END) > 1 THEN NULL ELSE max(supply_unit_id) END AS supply_unit_id,
        CASE WHEN count(DISTINCT supply_unit_name) + max(CASE WHEN supply_unit_name IS NULL THEN 1 ELSE 0 END) > 1 THEN NULL ELSE max(supply_unit_name) END AS supply_unit_name,
        CASE WHEN count(DISTINCT community_id) + max(CASE WHEN community_id IS NULL THEN 1 ELSE 0 END) > 1 THEN NULL ELSE max(community_id) END AS community_id,
        CASE WHEN count(DISTINCT community_name) + max(CASE WHEN community_name IS NULL THEN 1 ELSE 0 END) > 1 THEN NULL ELSE max(community_name) END AS community_name,
        count(*) > 1 AS conflict
    FROM cleaned WHERE user_id IS NOT NULL GROUP BY user_id
),
communities AS (
    SELECT user_id AS id, community_id FROM master WHERE community_id IS NOT NULL
),
types AS (
    SELECT user_id AS id, user_type FROM master WHERE user_type IS NOT NULL
),
means AS (
    SELECT c.community_id, r.date, CAST(sum(r.value) AS DOUBLE) / count(*) AS mean_value
    FROM clean_readings r JOIN communities c ON r.meter = c.id
    GROUP BY c.community_id, r.date
),
deltas AS (
    SELECT *, mean_value - lag(mean_value) OVER (PARTITION BY community_id ORDER BY date) AS delta FROM means
),
d2 AS (
    SELECT *, lag(delta) OVER (PARTITION BY community_id ORDER BY date) AS prev FROM deltas WHERE delta IS NOT NULL
)
SELECT community_id, date, mean_value, delta,
       CASE WHEN 0.2 * delta > coalesce(prev, delta) THEN 'x' ELSE 'o' END AS flag
FROM d2

WITH parsed AS (
    SELECT trim(ID) AS id,
           CASE WHEN regexp_full_match(split_part(trim(DATA_DATE), ' ', 1), '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}') THEN CAST(try_strptime(replace(split_part(trim(DATA_DATE), ' ', 1), '/', '-'), '%Y-%m-%d') AS DATE) END AS date,
           coalesce(DATA_WHOLE_FLAGS = '1', false) AS complete,
           list_transform([P1, P2, P3, P4, P5, P6, P7, P8, P9, P10, P11, P12, P13, P14, P15, P16, P17, P18, P19, P20, P21, P22, P23, P24, P25, P26, P27, P28, P29, P30, P31, P32, P33, P34, P35, P36, P37, P38, P39, P40, P41, P42, P43, P44, P45, P46, P47, P48, P49, P50, P51, P52, P53, P54, P55, P56, P57, P58, P59, P60, P61, P62, P63, P64, P65, P66, P67, P68, P69, P70, P71, P72, P73, P74, P75, P76, P77, P78, P79, P80, P81, P82, P83, P84, P85, P86, P87, P88, P89, P90, P91, P92, P93, P94, P95, P96], lambda x: TRY_CAST(trim(x) AS DECIMAL(28,10))) AS s
    FROM load_curves
),
valid_curves AS (
    SELECT * FROM parsed
    WHERE id IS NOT NULL AND id <> '' AND date IS NOT NULL
      AND len(list_filter(s, lambda x: x IS NULL OR x < 0)) = 0
),
cand AS (
    SELECT id, date, s, bool_or(complete) AS complete FROM valid_curves GROUP BY id, date, s
),
ranked_curves AS (
    SELECT *, count(*) OVER (PARTITION BY id, date) AS n_cand,
           sum(CAST(complete AS INTEGER)) OVER (PARTITION BY id, date) AS n_complete
    FROM cand
),
canonical AS (
    SELECT id, date, complete, s, list_sum(s) AS usage_dec
    FROM ranked_curves WHERE n_cand = 1 OR (complete AND n_complete = 1)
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
feed AS (
    SELECT trim(meter_id) AS meter,
           trim(read_time) AS t,
           string_split_regex(trim(read_time), '[-/ :]') AS p,
           TRY_CAST(trim(reading) AS DECIMAL(28,10)) AS value_dec,
           recv_ts
    FROM meter_readings
),
typed AS (
    SELECT meter,
           CASE WHEN regexp_full_match(t, '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?') AND coalesce(CAST(p[6] AS INTEGER), 0) < 60
                THEN CAST(try_strptime(p[1] || '-' || p[2] || '-' || p[3] || ' ' || p[4] || ':' || p[5] || ':' || coalesce(p[6], '00'),
                                  '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS read_ts,
           value_dec, recv_ts
    FROM feed
),
valid AS (
    SELECT meter, read_ts, value_dec, recv_ts FROM typed
    WHERE meter IS NOT NULL AND meter <> '' AND read_ts IS NOT NULL AND value_dec IS NOT NULL AND value_dec >= 0
),
curve_ids AS (SELECT DISTINCT id FROM canonical),
reading_ids AS (SELECT DISTINCT meter AS id FROM valid)
SELECT m.community_id, count(*) AS n_customers,
       count(c.id) AS n_with_curves, count(r.id) AS n_with_readings
FROM master m LEFT JOIN curve_ids c ON m.user_id = c.id LEFT JOIN reading_ids r ON m.user_id = r.id
WHERE m.community_id IS NOT NULL
GROUP BY m.community_id

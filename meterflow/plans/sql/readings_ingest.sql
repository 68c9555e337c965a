WITH feed AS (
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
)
SELECT meter, read_ts, CAST(value_dec AS DOUBLE) AS value, recv_ts,
       CAST(epoch_us(recv_ts) - epoch_us(read_ts) AS DOUBLE) / 1000000.0 AS lateness_s
FROM valid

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
),
deduped AS (
    SELECT meter, read_ts,
           arg_min(value_dec, (recv_ts, value_dec)) AS value_dec,
           min(recv_ts) AS recv_ts,
           count(*) AS copies
    FROM valid GROUP BY meter, read_ts
),
slotted AS (
    SELECT meter, CAST(read_ts AS DATE) AS date,
           CAST(hour(read_ts) * 4 + minute(read_ts) // 15 + 1 AS INTEGER) AS slot, value_dec
    FROM deduped WHERE second(read_ts) = 0 AND minute(read_ts) % 15 = 0
),
days AS (SELECT DISTINCT meter, date FROM slotted),
grid AS (SELECT d.meter, d.date, CAST(k AS INTEGER) AS slot FROM days d, range(1, 97) t(k)),
missing AS (
    SELECT g.meter, g.date, g.slot FROM grid g
    LEFT JOIN (SELECT DISTINCT meter, date, slot FROM slotted) s ON g.meter = s.meter AND g.date = s.date AND g.slot = s.slot
    WHERE s.slot IS NULL
),
islands AS (
    SELECT *, slot - row_number() OVER (PARTITION BY meter, date ORDER BY slot) AS island FROM missing
)
SELECT meter, date, CAST(min(slot) AS INTEGER) AS gap_start_slot, CAST(max(slot) AS INTEGER) AS gap_end_slot,
       CAST(count(*) AS INTEGER) AS n_slots
FROM islands GROUP BY meter, date, island

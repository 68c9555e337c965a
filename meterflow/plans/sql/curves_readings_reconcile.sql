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
readings_slots AS (SELECT meter AS id, date, slot, value_dec AS r FROM slotted),
curve_slots AS (SELECT id, date, CAST(generate_subscripts(s, 1) AS INTEGER) AS slot, unnest(s) AS c FROM canonical)
SELECT k.id, k.date, CAST(count(*) AS INTEGER) AS n_both,
       CAST(count(*) FILTER (WHERE abs(k.c - r.r) > 0.0005) AS INTEGER) AS n_diff,
       CAST(sum(k.c) AS DOUBLE) AS curve_sum, CAST(sum(r.r) AS DOUBLE) AS reading_sum
FROM curve_slots k JOIN readings_slots r ON k.id = r.id AND k.date = r.date AND k.slot = r.slot
GROUP BY 1, 2

WITH parsed AS (
    SELECT trim(ID) AS id, CASE WHEN regexp_full_match(split_part(trim(DATA_DATE), ' ', 1), '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}') THEN CAST(try_strptime(replace(split_part(trim(DATA_DATE), ' ', 1), '/', '-'), '%Y-%m-%d') AS DATE) END AS date, DATA_WHOLE_FLAGS AS flag,
           coalesce(DATA_WHOLE_FLAGS = '1', false) AS complete,
           list_transform([P1, P2, P3, P4, P5, P6, P7, P8, P9, P10, P11, P12, P13, P14, P15, P16, P17, P18, P19, P20, P21, P22, P23, P24, P25, P26, P27, P28, P29, P30, P31, P32, P33, P34, P35, P36, P37, P38, P39, P40, P41, P42, P43, P44, P45, P46, P47, P48, P49, P50, P51, P52, P53, P54, P55, P56, P57, P58, P59, P60, P61, P62, P63, P64, P65, P66, P67, P68, P69, P70, P71, P72, P73, P74, P75, P76, P77, P78, P79, P80, P81, P82, P83, P84, P85, P86, P87, P88, P89, P90, P91, P92, P93, P94, P95, P96], lambda x: TRY_CAST(trim(x) AS DECIMAL(28,10))) AS s
    FROM load_curves
),
valid AS (
    SELECT DISTINCT id, date, flag, complete, s FROM parsed
    WHERE id <> '' AND date IS NOT NULL AND len(list_filter(s, lambda x: x IS NULL OR x < 0)) = 0
),
marked AS (
    SELECT *, s[96] = 0 AND len(list_filter(s, lambda x: x <> 0)) > 0 AS cut,
           list_position(list_reverse(list_transform(s, lambda x: x <> 0)), true) AS from_end
    FROM valid
),
with_copy AS (
    SELECT *, bool_or(NOT cut) OVER (PARTITION BY id, date) AS has_complete_copy FROM marked
)
SELECT id, date, CAST(98 - from_end AS INTEGER) AS first_zero_slot, complete AS flagged_complete, has_complete_copy
FROM with_copy WHERE cut

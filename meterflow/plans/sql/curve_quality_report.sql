WITH rows AS (
    SELECT trim(ID) AS id, * EXCLUDE (ID) FROM load_curves WHERE trim(ID) <> ''
),
distinct_rows AS (
    SELECT *, count(*) AS copies FROM rows GROUP BY ALL
),
per_row AS (
    SELECT id, copies,
           CASE WHEN regexp_full_match(split_part(trim(DATA_DATE), ' ', 1), '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}') THEN CAST(try_strptime(replace(split_part(trim(DATA_DATE), ' ', 1), '/', '-'), '%Y-%m-%d') AS DATE) END AS date,
           len(list_filter(list_transform([P1, P2, P3, P4, P5, P6, P7, P8, P9, P10, P11, P12, P13, P14, P15, P16, P17, P18, P19, P20, P21, P22, P23, P24, P25, P26, P27, P28, P29, P30, P31, P32, P33, P34, P35, P36, P37, P38, P39, P40, P41, P42, P43, P44, P45, P46, P47, P48, P49, P50, P51, P52, P53, P54, P55, P56, P57, P58, P59, P60, P61, P62, P63, P64, P65, P66, P67, P68, P69, P70, P71, P72, P73, P74, P75, P76, P77, P78, P79, P80, P81, P82, P83, P84, P85, P86, P87, P88, P89, P90, P91, P92, P93, P94, P95, P96], lambda x: TRY_CAST(trim(x) AS DECIMAL(28,10))), lambda x: x IS NULL OR x < 0)) * copies AS bad_cells,
           CASE WHEN (CASE WHEN regexp_full_match(split_part(trim(DATA_DATE), ' ', 1), '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}') THEN CAST(try_strptime(replace(split_part(trim(DATA_DATE), ' ', 1), '/', '-'), '%Y-%m-%d') AS DATE) END) IS NULL THEN copies ELSE 0 END AS bad_date,
           CASE WHEN coalesce(DATA_WHOLE_FLAGS = '1', false) THEN 0 ELSE copies END AS incomplete
    FROM distinct_rows
)
SELECT id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(sum(bad_date) AS BIGINT) AS n_bad_date,
       CAST(sum(bad_cells) AS BIGINT) AS n_bad_cells, CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats,
       CAST(sum(incomplete) AS BIGINT) AS n_incomplete, count(DISTINCT date) AS n_days
FROM per_row GROUP BY id

SELECT CASE WHEN regexp_full_match(split_part(trim(DATA_DATE), ' ', 1), '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}') THEN CAST(try_strptime(replace(split_part(trim(DATA_DATE), ' ', 1), '/', '-'), '%Y-%m-%d') AS DATE) END AS date, count(*) AS n FROM load_curves GROUP BY 1

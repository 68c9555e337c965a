SELECT regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS id, count(*) AS n FROM load_curves GROUP BY 1

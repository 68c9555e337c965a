WITH pairs AS (
    SELECT CASE WHEN value IS NOT NULL AND regexp_matches(value, '((?:[0-9]{1,3}[.]){3}[0-9]{1,3}(?:[.][A-Za-z0-9_-]+)?)[ 	]>[ 	]((?:[0-9]{1,3}[.]){3}[0-9]{1,3}(?:[.][A-Za-z0-9_-]+)?)')
                THEN regexp_extract(value, '((?:[0-9]{1,3}[.]){3}[0-9]{1,3}(?:[.][A-Za-z0-9_-]+)?)[ 	]>[ 	]((?:[0-9]{1,3}[.]){3}[0-9]{1,3}(?:[.][A-Za-z0-9_-]+)?)', 1) ELSE '-' END AS src,
           CASE WHEN value IS NOT NULL AND regexp_matches(value, '((?:[0-9]{1,3}[.]){3}[0-9]{1,3}(?:[.][A-Za-z0-9_-]+)?)[ 	]>[ 	]((?:[0-9]{1,3}[.]){3}[0-9]{1,3}(?:[.][A-Za-z0-9_-]+)?)')
                THEN regexp_extract(value, '((?:[0-9]{1,3}[.]){3}[0-9]{1,3}(?:[.][A-Za-z0-9_-]+)?)[ 	]>[ 	]((?:[0-9]{1,3}[.]){3}[0-9]{1,3}(?:[.][A-Za-z0-9_-]+)?)', 2) ELSE '-' END AS dst,
           value
    FROM packet_log
),
flows AS (
    SELECT src, dst, count(*) AS packets FROM pairs GROUP BY src, dst
),
laddered AS (
    SELECT src, dst, packets, CAST(level AS INTEGER) AS level
    FROM flows, range(1, 6) t(level) WHERE packets > 1000
)
SELECT level, CASE WHEN src = '-' THEN src WHEN level = 5 THEN '*' ELSE array_to_string((string_split(src, '.'))[1:5 - level], '.') || '.*' END AS src, CASE WHEN dst = '-' THEN dst WHEN level = 5 THEN '*' ELSE array_to_string((string_split(dst, '.'))[1:5 - level], '.') || '.*' END AS dst, count(*) AS n_flows, sum(packets) AS packets
FROM laddered GROUP BY 1, 2, 3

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
timed AS (
    SELECT src, dst,
           CASE WHEN regexp_matches(substr(value, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN date_trunc('hour', CAST(try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) END AS hour
    FROM pairs
)
SELECT hour, src AS "IN", dst AS "OUT", count(*) AS "count" FROM timed WHERE hour IS NOT NULL GROUP BY 1, 2, 3

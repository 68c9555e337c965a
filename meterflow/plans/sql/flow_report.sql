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
)
SELECT src AS "IN", dst AS "OUT", packets AS "count" FROM flows
ORDER BY packets DESC, src, dst

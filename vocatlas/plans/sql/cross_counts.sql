-- Joint frequencies of school attendance, employment and signed contract, nulls as values.
SELECT V3002, VD4002, V4029, count(*) AS n FROM pnad GROUP BY ALL
ORDER BY n DESC, V3002 NULLS LAST, VD4002 NULLS LAST, V4029 NULLS LAST

-- Frequency of each job-position code of the survey, null included, most frequent first.
SELECT VD4009 AS valor, count(*) AS n FROM pnad GROUP BY VD4009 ORDER BY n DESC, valor ASC NULLS LAST

-- Each distinct occupation code of the hiring register with its technology axis and hires.
WITH codes AS (
  SELECT cbo_2002, count(*) FILTER (WHERE saldo_movimentacao = 1) AS admissoes FROM caged
  WHERE cbo_2002 IS NOT NULL GROUP BY cbo_2002
)
SELECT c.cbo_2002 AS cbo, d.descricao,
  CAST(CASE c.cbo_2002 WHEN '351605' THEN 13 WHEN '354820' THEN 5 WHEN '325205' THEN 9 WHEN '325005' THEN 9 ELSE
    CASE substr(c.cbo_2002, 1, 3)
      WHEN '321' THEN 1 WHEN '322' THEN 1 WHEN '323' THEN 1 WHEN '324' THEN 1 WHEN '325' THEN 1 WHEN '326' THEN 1
      WHEN '311' THEN 3 WHEN '313' THEN 3 WHEN '317' THEN 6 WHEN '312' THEN 7 WHEN '318' THEN 7
      WHEN '374' THEN 10 WHEN '376' THEN 10 WHEN '314' THEN 11 WHEN '300' THEN 11 WHEN '301' THEN 12
      WHEN '351' THEN 4 WHEN '352' THEN 4 WHEN '353' THEN 4 WHEN '354' THEN 4 WHEN '391' THEN 4 END END AS INTEGER) AS eixo,
  c.admissoes
FROM codes c LEFT JOIN cbo d ON d.cbo_2002 = c.cbo_2002

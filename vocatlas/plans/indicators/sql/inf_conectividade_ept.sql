-- Connectivity tiers of technical secondary schools, percent of schools per scope, cut and year.
WITH base AS (
  SELECT ano, sigla_uf, rede,
    CASE WHEN banda_larga = 1 AND internet_alunos = 1 THEN 1 WHEN banda_larga = 1 THEN 2
         WHEN internet = 1 THEN 3 ELSE 4 END AS tier
  FROM escola WHERE ano BETWEEN 2020 AND 2024 AND coalesce(quantidade_matricula_medio_tecnico, 0) > 0
), scoped AS (
  SELECT sigla_uf AS uf, * FROM base WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM base
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM scoped UNION ALL SELECT 'rede_estadual', * FROM scoped WHERE rede = '2'
), agg AS (
  SELECT uf, recorte, ano, count(*) AS n,
    count(*) FILTER (WHERE tier = 1) AS t1, count(*) FILTER (WHERE tier = 2) AS t2,
    count(*) FILTER (WHERE tier = 3) AS t3, count(*) FILTER (WHERE tier = 4) AS t4
  FROM cuts GROUP BY uf, recorte, ano
)
SELECT uf, recorte, ano, n AS n_escolas,
  round(CAST(CAST(100.0 * (t1 / n) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS tier_1,
  round(CAST(CAST(100.0 * (t2 / n) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS tier_2,
  round(CAST(CAST(100.0 * (t3 / n) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS tier_3,
  round(CAST(CAST(100.0 * (t4 / n) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS tier_4,
  round(CAST(CAST(100.0 * (t1 / n) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS valor
FROM agg

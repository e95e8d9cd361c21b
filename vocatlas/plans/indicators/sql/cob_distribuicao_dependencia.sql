-- Share of vocational enrolment per network in each scope's latest census year (2020-2024).
WITH base AS (
  SELECT ano, sigla_uf, rede,
         coalesce(quantidade_matricula_medio_tecnico, 0) + coalesce(quantidade_matricula_eja_medio_tecnico, 0) AS ept
  FROM escola WHERE ano BETWEEN 2020 AND 2024
), scoped AS (
  SELECT sigla_uf AS uf, ano, rede, ept FROM base WHERE sigla_uf IS NOT NULL
  UNION ALL SELECT 'BR', ano, rede, ept FROM base
), latest AS (
  SELECT uf, max(ano) AS ano FROM scoped GROUP BY uf
), agg AS (
  SELECT s.uf, s.ano, sum(ept) AS total,
    sum(CASE WHEN rede = '1' THEN ept END) AS f, sum(CASE WHEN rede = '2' THEN ept END) AS e,
    sum(CASE WHEN rede = '3' THEN ept END) AS m, sum(CASE WHEN rede = '4' THEN ept END) AS p
  FROM scoped s JOIN latest l ON s.uf = l.uf AND s.ano = l.ano GROUP BY s.uf, s.ano
)
SELECT uf, ano,
  CASE WHEN total = 0 THEN 0.0 ELSE coalesce(round(CAST(CAST(100.0 * (f / total) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) END AS federal,
  CASE WHEN total = 0 THEN 0.0 ELSE coalesce(round(CAST(CAST(100.0 * (e / total) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) END AS estadual,
  CASE WHEN total = 0 THEN 0.0 ELSE coalesce(round(CAST(CAST(100.0 * (m / total) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) END AS municipal,
  CASE WHEN total = 0 THEN 0.0 ELSE coalesce(round(CAST(CAST(100.0 * (p / total) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) END AS privada,
  CAST(total AS BIGINT) AS total_matriculas
FROM agg

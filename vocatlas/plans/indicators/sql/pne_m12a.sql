-- Technical share of upper-secondary enrolment with two-year change and gap to the 50% target.
WITH base AS (
  SELECT ano, sigla_uf, rede,
    coalesce(quantidade_matricula_medio_tecnico, 0) + coalesce(quantidade_matricula_profissional_tecnica_concomitante, 0) AS num,
    coalesce(quantidade_matricula_medio, 0) + coalesce(quantidade_matricula_profissional_tecnica_concomitante, 0) AS den
  FROM escola WHERE ano BETWEEN 2020 AND 2024
), scoped AS (
  SELECT sigla_uf AS uf, * FROM base WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM base
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM scoped UNION ALL SELECT 'rede_estadual', * FROM scoped WHERE rede = '2'
), agg AS (
  SELECT uf, recorte, ano, sum(num) AS num, sum(den) AS den FROM cuts GROUP BY uf, recorte, ano
), v AS (
  SELECT uf, recorte, ano,
    CASE WHEN den <> 0 THEN round(CAST(CAST(least(100.0, CAST(100 * num AS DOUBLE) / den) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS valor
  FROM agg
)
SELECT uf, recorte, ano, valor,
  round(CAST(CAST(valor - lag(valor, 2) OVER (PARTITION BY uf, recorte ORDER BY ano) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS var_bienio_pp,
  round(CAST(CAST(50.0 - valor AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS gap_pp
FROM v

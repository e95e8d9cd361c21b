-- Growth and compound annual growth of course enrolment, 2019 against 2024, suppressed under 1000.
WITH base AS (
  SELECT * FROM turma WHERE ano IN (2019, 2024) AND id_curso_educacao_profissional IS NOT NULL
    AND quantidade_matriculas IS NOT NULL
), scoped AS (
  SELECT sigla_uf AS uf, * FROM base WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM base
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM scoped UNION ALL SELECT 'rede_estadual', * FROM scoped WHERE rede = '2'
), agg AS (
  SELECT uf, recorte,
    CAST(coalesce(sum(quantidade_matriculas) FILTER (WHERE ano = 2019), 0) AS BIGINT) AS b,
    CAST(coalesce(sum(quantidade_matriculas) FILTER (WHERE ano = 2024), 0) AS BIGINT) AS e
  FROM cuts GROUP BY uf, recorte
)
SELECT uf, recorte, b AS matriculas_base, e AS matriculas_atual,
  CASE WHEN b >= 1000 THEN round(CAST(CAST(100.0 * CAST(e - b AS DOUBLE) / b AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS valor,
  CASE WHEN b >= 1000 THEN round(CAST(CAST(100.0 * (pow(CAST(e AS DOUBLE) / b, 1.0 / 5) - 1) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS cagr_5y_pct,
  b < 1000 AS base_insuficiente
FROM agg

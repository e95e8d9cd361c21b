-- Post-secondary technical enrolment per year, the 2036 target and a straight-line projection.
WITH base AS (
  SELECT ano, sigla_uf, rede, coalesce(quantidade_matricula_profissional_tecnica_subsequente, 0) AS q
  FROM escola WHERE ano BETWEEN 2020 AND 2024
), scoped AS (
  SELECT sigla_uf AS uf, * FROM base WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM base
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM scoped UNION ALL SELECT 'rede_estadual', * FROM scoped WHERE rede = '2'
), agg AS (
  SELECT uf, recorte, ano, CAST(sum(q) AS BIGINT) AS valor FROM cuts GROUP BY uf, recorte, ano
), ends AS (
  SELECT uf,
    min(ano) FILTER (WHERE valor > 0) AS base_ano, max(ano) AS end_ano
  FROM agg WHERE recorte = 'total_estado' GROUP BY uf
), line AS (
  SELECT e.uf, e.base_ano, e.end_ano, b.valor AS base_v, z.valor AS end_v
  FROM ends e
  LEFT JOIN agg b ON b.uf = e.uf AND b.recorte = 'total_estado' AND b.ano = e.base_ano
  LEFT JOIN agg z ON z.uf = e.uf AND z.recorte = 'total_estado' AND z.ano = e.end_ano
)
SELECT a.uf, a.recorte, a.ano, a.valor,
  CASE WHEN a.recorte = 'total_estado' THEN CAST(round(1.6 * l.base_v) AS BIGINT) END AS meta_2036,
  CASE WHEN a.recorte = 'total_estado' AND l.base_ano IS NOT NULL AND l.base_ano <> l.end_ano
       THEN CAST(trunc(l.end_v + (CAST(l.end_v - l.base_v AS DOUBLE) / (l.end_ano - l.base_ano)) * (2036 - l.end_ano)) AS BIGINT) END AS projecao_2036
FROM agg a LEFT JOIN line l ON a.uf = l.uf

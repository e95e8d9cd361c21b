-- Vocational enrolment by modality with its share and its growth over five years.
WITH scoped AS (
  SELECT sigla_uf AS uf, * FROM escola WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM escola
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM scoped UNION ALL SELECT 'rede_estadual', * FROM scoped WHERE rede = '2'
), agg AS (
  SELECT uf, recorte, ano, unnest(['integrada', 'concomitante', 'subsequente', 'eja']) AS modalidade, unnest([
    sum(coalesce(quantidade_matricula_medio_tecnico, 0)), sum(coalesce(quantidade_matricula_profissional_tecnica_concomitante, 0)),
    sum(coalesce(quantidade_matricula_profissional_tecnica_subsequente, 0)), sum(coalesce(quantidade_matricula_eja_medio_tecnico, 0))
  ])::BIGINT AS n
  FROM cuts GROUP BY uf, recorte, ano
), shares AS (
  SELECT *, sum(n) OVER (PARTITION BY uf, recorte, ano) AS total FROM agg
)
SELECT a.uf, a.recorte, a.ano, a.modalidade, a.n AS matriculas,
  round(CAST(CAST(CAST(100 * a.n AS DOUBLE) / nullif(a.total, 0) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS pct,
  b.n AS matriculas_base,
  CASE WHEN b.n >= 1000 THEN round(CAST(CAST(CAST(100 * (a.n - b.n) AS DOUBLE) / b.n AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END
    AS crescimento_5y_pct
FROM shares a LEFT JOIN agg b ON b.uf = a.uf AND b.recorte = a.recorte AND b.modalidade = a.modalidade AND b.ano = a.ano - 5

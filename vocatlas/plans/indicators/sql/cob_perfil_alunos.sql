-- Sex, race and age profile of vocational students in each scope's latest census year.
WITH scoped AS (
  SELECT sigla_uf AS uf, * FROM escola WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM escola
), latest AS (SELECT uf, max(ano) AS ano FROM scoped GROUP BY uf
), sch AS (
  SELECT s.*,
    s.quantidade_matricula_medio_tecnico + s.quantidade_matricula_profissional_tecnica_concomitante
      + s.quantidade_matricula_profissional_tecnica_subsequente + s.quantidade_matricula_eja_medio_tecnico AS ept
  FROM scoped s JOIN latest l ON s.uf = l.uf AND s.ano = l.ano
  WHERE s.etapa_ensino_profissional_tecnica = 1 AND s.quantidade_matricula_educacao_basica > 0
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM sch UNION ALL SELECT 'rede_estadual', * FROM sch WHERE rede = '2'
), agg AS (
  SELECT uf, recorte, CAST(sum(ept) AS BIGINT) AS valor, count(*) AS n,
    coalesce(sum(quantidade_matricula_feminino), 0) AS fe, coalesce(sum(quantidade_matricula_masculino), 0) AS ma,
    coalesce(sum(quantidade_matricula_nao_declarada), 0) AS nd,
    coalesce(sum(quantidade_matricula_branca), 0) AS br, coalesce(sum(quantidade_matricula_preta), 0) AS pr,
    coalesce(sum(quantidade_matricula_parda), 0) AS pa, coalesce(sum(quantidade_matricula_amarela), 0) AS am,
    coalesce(sum(quantidade_matricula_indigena), 0) AS ind,
    coalesce(sum(quantidade_matricula_idade_15_17), 0) AS a1, coalesce(sum(quantidade_matricula_idade_18), 0) AS a2
  FROM cuts GROUP BY uf, recorte
), spine AS (
  SELECT l.uf, l.ano, c.recorte FROM latest l, (VALUES ('total_estado'), ('rede_estadual')) c(recorte)
)
SELECT s.uf, s.recorte, s.ano, a.valor, a.n AS qtd_escolas_ept,
  CASE WHEN fe + ma + nd = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (fe / (fe + ma + nd)) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS pct_feminino,
  CASE WHEN fe + ma + nd = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (ma / (fe + ma + nd)) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS pct_masculino,
  CASE WHEN fe + ma + nd = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (nd / (fe + ma + nd)) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS pct_nao_declarada,
  CASE WHEN br + pr + pa + am + ind = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (br / (br + pr + pa + am + ind)) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS pct_branca,
  CASE WHEN br + pr + pa + am + ind = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (pr / (br + pr + pa + am + ind)) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS pct_preta,
  CASE WHEN br + pr + pa + am + ind = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (pa / (br + pr + pa + am + ind)) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS pct_parda,
  CASE WHEN br + pr + pa + am + ind = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (am / (br + pr + pa + am + ind)) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS pct_amarela,
  CASE WHEN br + pr + pa + am + ind = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (ind / (br + pr + pa + am + ind)) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS pct_indigena,
  CASE WHEN a1 + a2 = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (a1 / (a1 + a2)) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS pct_15_17,
  CASE WHEN a1 + a2 = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (a2 / (a1 + a2)) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS pct_18
FROM spine s LEFT JOIN agg a ON a.uf = s.uf AND a.recorte = s.recorte

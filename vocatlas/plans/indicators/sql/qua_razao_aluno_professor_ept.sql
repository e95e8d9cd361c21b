-- Vocational students per vocational teacher in each scope's latest census year.
WITH scoped AS (
  SELECT sigla_uf AS uf, * FROM escola WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM escola
), latest AS (SELECT uf, max(ano) AS ano FROM scoped GROUP BY uf
), sch AS (
  SELECT s.uf, s.ano, s.rede,
    s.quantidade_matricula_medio_tecnico + s.quantidade_matricula_profissional_tecnica_concomitante
      + s.quantidade_matricula_profissional_tecnica_subsequente + s.quantidade_matricula_eja_medio_tecnico AS ept,
    s.quantidade_docente_profissional_tecnica AS doc
  FROM scoped s JOIN latest l ON s.uf = l.uf AND s.ano = l.ano
  WHERE s.etapa_ensino_profissional_tecnica = 1
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM sch UNION ALL SELECT 'rede_estadual', * FROM sch WHERE rede = '2'
), agg AS (
  SELECT uf, recorte, ano, CAST(sum(ept) AS BIGINT) AS matriculas, CAST(sum(doc) AS BIGINT) AS docentes
  FROM cuts GROUP BY uf, recorte, ano
)
SELECT uf, recorte, ano, matriculas, docentes,
  CASE WHEN docentes <> 0
       THEN (sign(matriculas) * sign(docentes) * ((2 * abs(CAST(matriculas AS HUGEINT)) * 100 + abs(docentes)) // (2 * abs(docentes))))::DOUBLE / 100
  END AS valor
FROM agg

-- Vocational enrolment and distinct teaching stages in each scope's latest year with courses.
WITH base AS (
  SELECT * FROM turma
  WHERE ano BETWEEN 2020 AND 2024 AND id_curso_educacao_profissional IS NOT NULL AND quantidade_matriculas IS NOT NULL
), scoped AS (
  SELECT sigla_uf AS uf, ano, etapa_ensino, quantidade_matriculas AS q FROM base WHERE sigla_uf IS NOT NULL
  UNION ALL SELECT 'BR', ano, etapa_ensino, quantidade_matriculas FROM base
), latest AS (SELECT uf, max(ano) AS ano FROM scoped GROUP BY uf)
SELECT s.uf, s.ano, CAST(sum(q) AS BIGINT) AS total_matriculas_ept, count(DISTINCT etapa_ensino) AS etapas_distintas,
       CAST(NULL AS DOUBLE) AS valor
FROM scoped s JOIN latest l USING (uf, ano) GROUP BY s.uf, s.ano

-- Thirty largest courses of the latest year with their axis, and enrolment and courses per axis.
WITH rows AS (
  SELECT id_curso_educacao_profissional AS curso, quantidade_matriculas AS q FROM turma
  WHERE id_curso_educacao_profissional IS NOT NULL AND quantidade_matriculas IS NOT NULL
    AND ano = (SELECT max(ano) FROM turma WHERE id_curso_educacao_profissional IS NOT NULL AND quantidade_matriculas IS NOT NULL)
), per AS (
  SELECT curso, CAST(sum(q) AS BIGINT) AS matriculas,
         CAST(trunc(TRY_CAST(curso AS BIGINT) / 1000) AS INTEGER) AS eixo
  FROM rows GROUP BY curso
)
(SELECT 'curso' AS nivel, curso, eixo, matriculas, CAST(NULL AS BIGINT) AS cursos FROM per ORDER BY matriculas DESC, curso LIMIT 30)
UNION ALL
SELECT 'eixo', NULL, eixo, CAST(sum(matriculas) AS BIGINT), count(*) FROM per GROUP BY eixo

-- Share of the courses opened in a year that still run some years later.
WITH rows AS (
  SELECT DISTINCT sigla_uf, id_escola, id_curso_educacao_profissional AS curso, ano FROM turma
  WHERE id_curso_educacao_profissional IS NOT NULL AND sigla_uf IS NOT NULL
), years AS (SELECT DISTINCT sigla_uf, ano FROM rows
), courses AS (SELECT sigla_uf, id_escola, curso, min(ano) AS opened, max(ano) AS closed FROM rows GROUP BY ALL
), followed AS (
  SELECT c.*, y.ano FROM courses c JOIN years y ON y.sigla_uf = c.sigla_uf AND y.ano >= c.opened
  WHERE c.opened > (SELECT min(f.ano) FROM years f WHERE f.sigla_uf = c.sigla_uf)
), scoped AS (SELECT sigla_uf AS uf, * FROM followed UNION ALL SELECT 'BR', * FROM followed
)
SELECT uf, opened AS ano_abertura, (ano - opened)::INTEGER AS anos_depois, count(*) AS cursos,
  count(*) FILTER (WHERE closed >= ano) AS ativos,
  round(CAST(CAST(CAST(100 * count(*) FILTER (WHERE closed >= ano) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS pct_ativos
FROM scoped GROUP BY uf, opened, ano

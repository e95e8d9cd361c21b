-- Course offerings opened in 2024 and closed since 2023, matched on school and course across networks.
WITH offers AS (
  SELECT DISTINCT ano, sigla_uf, rede, id_escola, id_curso_educacao_profissional AS curso
  FROM turma WHERE ano BETWEEN 2020 AND 2024 AND id_curso_educacao_profissional IS NOT NULL
), hist AS (SELECT DISTINCT id_escola, curso FROM offers WHERE ano < 2024
), cur AS (SELECT DISTINCT id_escola, curso FROM offers WHERE ano = 2024
), events AS (
  SELECT 'novos' AS kind, o.* FROM offers o
  WHERE o.ano = 2024 AND NOT EXISTS (SELECT 1 FROM hist h WHERE h.id_escola = o.id_escola AND h.curso = o.curso)
  UNION ALL
  SELECT 'fechados', o.* FROM offers o
  WHERE o.ano = 2023 AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.id_escola = o.id_escola AND c.curso = o.curso)
), scoped AS (
  SELECT sigla_uf AS uf, * FROM events WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM events
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM scoped UNION ALL SELECT 'rede_estadual', * FROM scoped WHERE rede = '2'
), agg AS (
  SELECT uf, recorte,
    count(DISTINCT (id_escola, curso)) FILTER (WHERE kind = 'novos') AS novos,
    count(DISTINCT (id_escola, curso)) FILTER (WHERE kind = 'fechados') AS fechados
  FROM cuts GROUP BY uf, recorte
), spine AS (
  SELECT uf, recorte FROM (VALUES ('AC'), ('AL'), ('AP'), ('AM'), ('BA'), ('CE'), ('DF'), ('ES'), ('GO'), ('MA'),
    ('MT'), ('MS'), ('MG'), ('PA'), ('PB'), ('PR'), ('PE'), ('PI'), ('RJ'), ('RN'), ('RS'), ('RO'), ('RR'), ('SC'),
    ('SP'), ('SE'), ('TO'), ('BR')) u(uf), (VALUES ('total_estado'), ('rede_estadual')) c(recorte)
)
SELECT s.uf, s.recorte, CAST(coalesce(a.novos, 0) AS BIGINT) AS novos, CAST(coalesce(a.fechados, 0) AS BIGINT) AS fechados,
  CAST(coalesce(a.novos, 0) - coalesce(a.fechados, 0) AS BIGINT) AS valor
FROM spine s LEFT JOIN agg a ON a.uf = s.uf AND a.recorte = s.recorte

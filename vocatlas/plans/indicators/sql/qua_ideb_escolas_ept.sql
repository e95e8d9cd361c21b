-- Mean upper-secondary IDEB of technical secondary schools per scope, cut and index year.
WITH j AS (
  SELECT i.ano, i.sigla_uf, e.rede, i.ideb
  FROM ideb i JOIN escola e ON e.id_escola = i.id_escola AND e.ano = i.ano
  WHERE i.ano IN (2017, 2019, 2021, 2023) AND i.ensino = 'medio' AND i.ideb IS NOT NULL
    AND coalesce(e.quantidade_matricula_medio_tecnico, 0) > 0 AND e.sigla_uf = i.sigla_uf
), scoped AS (
  SELECT sigla_uf AS uf, * FROM j UNION ALL SELECT 'BR', * FROM j
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM scoped UNION ALL SELECT 'rede_estadual', * FROM scoped WHERE rede = '2'
), agg AS (
  SELECT uf, recorte, ano, CAST(sum(CAST(ideb AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS s,
         CAST(count(*) AS HUGEINT) * 1000000 AS n6, count(*) AS n
  FROM cuts GROUP BY uf, recorte, ano
)
SELECT uf, recorte, ano, (sign(s) * ((2 * abs(s) * 100 + n6) // (2 * n6)))::DOUBLE / 100 AS valor, n AS n_escolas
FROM agg

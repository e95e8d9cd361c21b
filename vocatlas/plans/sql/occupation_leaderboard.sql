-- Thirty technician occupations with most hires (at least 100) in the register's latest year.
WITH per AS (
  SELECT cbo_2002, count(*) FILTER (WHERE saldo_movimentacao > 0) AS admissoes, sum(saldo_movimentacao) AS saldo
  FROM caged
  WHERE cbo_2002 IS NOT NULL AND cbo_2002 LIKE '3%' AND cbo_2002 NOT LIKE '33%' AND ano = (SELECT max(ano) FROM caged)
  GROUP BY cbo_2002
), top AS (
  SELECT *, row_number() OVER (ORDER BY admissoes DESC, cbo_2002) AS pos FROM per WHERE admissoes >= 100
)
SELECT CAST(pos AS INTEGER) AS posicao, t.cbo_2002 AS cbo, d.descricao, t.admissoes, CAST(t.saldo AS BIGINT) AS saldo
FROM top t LEFT JOIN cbo d ON d.cbo_2002 = t.cbo_2002 WHERE pos <= 30

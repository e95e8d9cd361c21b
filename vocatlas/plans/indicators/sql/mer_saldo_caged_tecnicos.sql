-- Calendar-year net hiring in technician occupations with the three codes that moved most.
WITH base AS (
  SELECT ano, sigla_uf, cbo_2002, saldo_movimentacao AS s FROM caged WHERE ano BETWEEN 2020 AND 2026 AND cbo_2002 LIKE '3%'
), scoped AS (
  SELECT sigla_uf AS uf, * FROM base WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM base
), per_code AS (SELECT uf, ano, cbo_2002, sum(s) AS saldo FROM scoped GROUP BY uf, ano, cbo_2002)
SELECT uf, ano, CAST(sum(saldo) AS BIGINT) AS valor,
  list({'cbo': cbo_2002, 'saldo': CAST(saldo AS BIGINT)} ORDER BY abs(saldo) DESC, cbo_2002)[1:3] AS top_3,
  CAST(ano AS VARCHAR) || '-Q1' AS vintage
FROM per_code GROUP BY uf, ano

WITH s AS (
  SELECT coalesce(sigla_uf, '-') AS uf, * FROM caged WHERE cbo_2002 LIKE '3%'
  UNION ALL SELECT 'BR', * FROM caged WHERE cbo_2002 LIKE '3%'
), d AS (
  SELECT *, competencia_declarada <= strftime(make_date(ano, mes, 1) + INTERVAL 1 MONTH, '%Y%m')::BIGINT AS ok
  FROM s WHERE uf <> '-'
)
SELECT uf, ano, mes, count(*) FILTER (saldo_movimentacao = 1) AS admissoes,
       count(*) FILTER (saldo_movimentacao = -1) AS desligamentos, sum(saldo_movimentacao)::BIGINT AS saldo,
       coalesce(sum(saldo_movimentacao) FILTER (ok), 0)::BIGINT AS saldo_no_prazo,
       coalesce(sum(saldo_movimentacao) FILTER (NOT ok), 0)::BIGINT AS saldo_tardio, max(data_carga) AS ultima_carga
FROM d GROUP BY ALL

-- Rows and non-null counts of every register column per year.
SELECT ano, coluna, linhas, nao_nulos FROM (
  SELECT ano, count(*) AS linhas,
    count(mes) AS mes, count(sigla_uf) AS sigla_uf, count(id_municipio) AS id_municipio, count(cbo_2002) AS cbo_2002,
    count(saldo_movimentacao) AS saldo_movimentacao, count(salario_mensal) AS salario_mensal,
    count(competencia_declarada) AS competencia_declarada, count(data_carga) AS data_carga
  FROM caged GROUP BY ano
) UNPIVOT (nao_nulos FOR coluna IN (mes, sigla_uf, id_municipio, cbo_2002, saldo_movimentacao, salario_mensal,
                                     competencia_declarada, data_carga))

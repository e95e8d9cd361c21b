WITH e AS (
  SELECT id_municipio, sum(quantidade_matricula_medio) AS em, sum(quantidade_matricula_profissional_tecnica) AS ept,
         count(*) FILTER (quantidade_matricula_profissional_tecnica > 0 OR quantidade_matricula_medio_tecnico > 0
                          OR quantidade_matricula_eja_medio_tecnico > 0) > 0 AS oferta
  FROM escola x WHERE ano = (SELECT max(ano) FROM escola z WHERE z.sigla_uf = x.sigla_uf) GROUP BY 1
), c AS (
  SELECT id_municipio, count(*) FILTER (saldo_movimentacao = 1) AS adm, sum(saldo_movimentacao) AS saldo
  FROM caged WHERE cbo_2002 LIKE '3%' AND cbo_2002 NOT LIKE '33%' AND ano = (SELECT max(ano) FROM caged) GROUP BY 1
), t AS (
  SELECT m.id_municipio, m.sigla_uf AS uf, trim(m.nome, ' ') AS nome, coalesce(em, 0)::BIGINT AS matriculas_em,
         coalesce(ept, 0)::BIGINT AS matriculas_ept, coalesce(oferta, false) AS tem_oferta,
         coalesce(adm, 0)::BIGINT AS admissoes, coalesce(saldo, 0)::BIGINT AS saldo
  FROM municipio m LEFT JOIN e USING (id_municipio) LEFT JOIN c USING (id_municipio)
), r AS (
  SELECT id_municipio, rank() OVER (PARTITION BY uf ORDER BY matriculas_em DESC)::INT AS posicao
  FROM t WHERE matriculas_em > 0 AND NOT tem_oferta
)
SELECT t.*, posicao FROM t LEFT JOIN r USING (id_municipio)

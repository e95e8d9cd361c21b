-- Sample size and weighted population per survey year and state, with two splits.
SELECT ano, sigla_uf, count(*) AS n_amostral, sum(V1028) AS populacao,
  count(*) FILTER (WHERE V2009 BETWEEN 15 AND 29) AS n_jovens, sum(V1028) FILTER (WHERE V2009 BETWEEN 15 AND 29) AS pop_jovens,
  count(*) FILTER (WHERE V3002 = '1') AS n_estudando, sum(V1028) FILTER (WHERE V3002 = '1') AS pop_estudando
FROM pnad GROUP BY ano, sigla_uf

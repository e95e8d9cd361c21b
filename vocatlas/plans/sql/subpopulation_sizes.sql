-- Sample size and weighted size of overlapping youth subsets of the survey.
SELECT 'jovens_15_29_ultimo_ano' AS rotulo, count(*) AS n, sum(V1028) AS populacao FROM pnad
  WHERE ano = (SELECT max(ano) FROM pnad) AND V2009 BETWEEN 15 AND 29
UNION ALL SELECT 'jovens_15_29_estudando', count(*), sum(V1028) FROM pnad WHERE V2009 BETWEEN 15 AND 29 AND V3002 = '1'
UNION ALL SELECT 'jovens_15_29_ocupados', count(*), sum(V1028) FROM pnad WHERE V2009 BETWEEN 15 AND 29 AND VD4002 = '1'
UNION ALL SELECT 'ocupados_com_carteira', count(*), sum(V1028) FROM pnad WHERE VD4002 = '1' AND V4029 = '1'
UNION ALL SELECT 'idade_29', count(*), sum(V1028) FROM pnad WHERE V2009 = 29

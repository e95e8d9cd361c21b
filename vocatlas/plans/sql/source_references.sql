WITH r AS (
  SELECT 'escola' AS tabela, 'id_municipio' AS coluna, id_municipio AS v, id_municipio IN (SELECT id_municipio FROM municipio) AS ok FROM escola
  UNION ALL SELECT 'saeb', 'id_municipio', id_municipio, id_municipio IN (SELECT id_municipio FROM municipio) FROM saeb
  UNION ALL SELECT 'caged', 'id_municipio', id_municipio, id_municipio IN (SELECT id_municipio FROM municipio) FROM caged
  UNION ALL SELECT 'caged', 'cbo_2002', cbo_2002, cbo_2002 IN (SELECT cbo_2002 FROM cbo) FROM caged
  UNION ALL SELECT 'turma', 'id_escola', id_escola, id_escola IN (SELECT id_escola FROM escola) FROM turma
  UNION ALL SELECT 'indicadores', 'id_escola', id_escola, id_escola IN (SELECT id_escola FROM escola) FROM indicadores
  UNION ALL SELECT 'ideb', 'id_escola', id_escola, id_escola IN (SELECT id_escola FROM escola) FROM ideb
), t AS (
  SELECT tabela, coluna, count(*) AS linhas, count(*) - count(v) AS nulos,
         count(*) FILTER (v IS NOT NULL AND NOT ok) AS orfas,
         count(DISTINCT v) FILTER (v IS NOT NULL AND NOT ok) AS valores_orfaos
  FROM r GROUP BY ALL
)
SELECT *, CASE WHEN linhas > nulos
               THEN ((20000 * orfas + linhas - nulos) // (2 * (linhas - nulos))) / 100.0 END::DOUBLE AS pct_orfas
FROM t

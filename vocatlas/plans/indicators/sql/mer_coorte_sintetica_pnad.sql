-- Weighted distribution over seven study and work paths at ages 17, 21, 25 and 29, latest year per scope.
WITH base AS (
  SELECT *,
    CASE WHEN V3002 = '1' AND V3003A IN ('8', '9', '10', '11') AND VD4002 = '1' AND (V4029 = '1' OR VD4009 = '07') THEN 'formal_estuda'
         WHEN V3002 = '1' AND V3003A IN ('8', '9', '10', '11') AND VD4002 = '1' THEN 'informal_estuda'
         WHEN V3002 = '1' AND V3003A IN ('8', '9', '10', '11') THEN 'so_estuda'
         WHEN VD4002 = '1' AND (V4029 = '1' OR VD4009 = '07') THEN 'so_formal'
         WHEN VD4002 = '1' THEN 'so_informal'
         WHEN V3002 IS DISTINCT FROM '1' THEN 'neet'
         ELSE 'outro_estuda' END AS path
  FROM pnad WHERE V2009 IN (17, 21, 25, 29) AND V1028 IS NOT NULL
), scoped AS (
  SELECT sigla_uf AS uf, * FROM base WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM base
), latest AS (SELECT uf, max(ano) AS ano FROM scoped GROUP BY uf
), cells AS (
  SELECT s.uf, s.ano, s.V2009 AS idade, 'total' AS sexo, s.V1028 AS w, s.path FROM scoped s JOIN latest l USING (uf, ano)
  UNION ALL
  SELECT s.uf, s.ano, s.V2009, s.V2007, s.V1028, s.path FROM scoped s JOIN latest l USING (uf, ano) WHERE s.V2007 IN ('1', '2')
), agg AS (
  SELECT uf, ano, idade, sexo, count(*) AS n, sum(w) AS w,
    sum(w) FILTER (WHERE path = 'formal_estuda') AS w1, sum(w) FILTER (WHERE path = 'informal_estuda') AS w2,
    sum(w) FILTER (WHERE path = 'so_estuda') AS w3, sum(w) FILTER (WHERE path = 'so_formal') AS w4,
    sum(w) FILTER (WHERE path = 'so_informal') AS w5, sum(w) FILTER (WHERE path = 'neet') AS w6,
    sum(w) FILTER (WHERE path = 'outro_estuda') AS w7
  FROM cells GROUP BY uf, ano, idade, sexo
), sh AS (
  SELECT uf, ano, idade, sexo, n, (n < 50 OR w <= 0) AS small,
    coalesce(round(CAST(CAST(100.0 * w1 / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS s1,
    coalesce(round(CAST(CAST(100.0 * w2 / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS s2,
    coalesce(round(CAST(CAST(100.0 * w3 / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS s3,
    coalesce(round(CAST(CAST(100.0 * w4 / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS s4,
    coalesce(round(CAST(CAST(100.0 * w5 / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS s5,
    coalesce(round(CAST(CAST(100.0 * w6 / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS s6,
    coalesce(round(CAST(CAST(100.0 * w7 / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS s7
  FROM agg
)
SELECT uf, ano, idade, sexo, n AS n_amostral, small AS insuficiente,
  CASE WHEN NOT small THEN s1 END AS formal_estuda, CASE WHEN NOT small THEN s2 END AS informal_estuda,
  CASE WHEN NOT small THEN s3 END AS so_estuda, CASE WHEN NOT small THEN s4 END AS so_formal,
  CASE WHEN NOT small THEN s5 END AS so_informal, CASE WHEN NOT small THEN s6 END AS neet,
  CASE WHEN NOT small THEN s7 END AS outro_estuda,
  CASE WHEN NOT small THEN round(CAST(CAST(s1 + s2 AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS trabalha_estuda,
  CASE WHEN NOT small THEN round(CAST(CAST(s1 + s2 + s3 AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS estuda_total,
  CASE WHEN NOT small THEN round(CAST(CAST(s1 + s2 + s4 + s5 AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS trabalha_total,
  CASE WHEN NOT small THEN round(CAST(CAST(s4 + s1 AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS formal_total
FROM sh

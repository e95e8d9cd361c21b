-- Weighted outcomes at age 29 by sex and race group; all four groups always appear.
WITH base AS (
  SELECT * FROM pnad WHERE V2009 = 29 AND V1028 IS NOT NULL
), scoped AS (
  SELECT sigla_uf AS uf, * FROM base WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM base
), latest AS (SELECT uf, max(ano) AS ano FROM scoped GROUP BY uf
), rows AS (
  SELECT s.uf, s.ano, s.V1028 AS w,
    CASE s.V2007 WHEN '1' THEN 'H' WHEN '2' THEN 'M' END || CASE WHEN s.V2010 = '1' THEN 'B' WHEN s.V2010 IN ('2', '4') THEN 'N' END AS grupo,
    CASE WHEN s.VD4002 = '1' AND TRY_CAST(substr(lpad(s.V4010, 4, '0'), 1, 1) AS INTEGER) BETWEEN 1 AND 2 THEN 'alta'
         WHEN s.VD4002 = '1' AND TRY_CAST(substr(lpad(s.V4010, 4, '0'), 1, 1) AS INTEGER) BETWEEN 3 AND 4 THEN 'media'
         WHEN s.VD4002 = '1' THEN 'baixa'
         WHEN s.V3002 = '1' THEN 'estudando' ELSE 'neet' END AS outcome
  FROM scoped s JOIN latest l USING (uf, ano)
), agg AS (
  SELECT uf, ano, grupo, count(*) AS n, sum(w) AS w,
    sum(w) FILTER (WHERE outcome = 'alta') AS a, sum(w) FILTER (WHERE outcome = 'media') AS m,
    sum(w) FILTER (WHERE outcome = 'baixa') AS b, sum(w) FILTER (WHERE outcome = 'estudando') AS e,
    sum(w) FILTER (WHERE outcome = 'neet') AS z
  FROM rows WHERE grupo IS NOT NULL GROUP BY uf, ano, grupo
), spine AS (
  SELECT l.uf, l.ano, g.grupo FROM latest l, (VALUES ('HB'), ('MB'), ('HN'), ('MN')) g(grupo)
), j AS (
  SELECT s.uf, s.ano, s.grupo, coalesce(a.n, 0) AS n, a.w, a.a, a.m, a.b, a.e, a.z,
         (coalesce(a.n, 0) < 50 OR coalesce(a.w <= 0, true)) AS small
  FROM spine s LEFT JOIN agg a ON a.uf = s.uf AND a.ano = s.ano AND a.grupo = s.grupo
)
SELECT uf, ano, grupo, n AS n_amostral, small AS insuficiente,
  CASE WHEN NOT small THEN coalesce(round(CAST(CAST(100.0 * a / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) END AS alta,
  CASE WHEN NOT small THEN coalesce(round(CAST(CAST(100.0 * m / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) END AS media,
  CASE WHEN NOT small THEN coalesce(round(CAST(CAST(100.0 * b / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) END AS baixa,
  CASE WHEN NOT small THEN coalesce(round(CAST(CAST(100.0 * e / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) END AS estudando,
  CASE WHEN NOT small THEN coalesce(round(CAST(CAST(100.0 * z / w AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) END AS neet
FROM j

-- Weighted NEET rate per scope and year; the nation is a second copy of the rows.
-- Rounding: half away from zero on the value's shortest decimal text.
WITH base AS (
  SELECT * FROM pnad
  WHERE ano BETWEEN 2020 AND 2025 AND V2009 BETWEEN 15 AND 29 AND V1028 IS NOT NULL
), scoped AS (
  SELECT sigla_uf AS uf, ano, V1028 AS w, V2009 AS age, V2007 AS sex, V3002, VD4002, VD4001
  FROM base WHERE sigla_uf IS NOT NULL
  UNION ALL
  SELECT 'BR', ano, V1028, V2009, V2007, V3002, VD4002, VD4001 FROM base
), flagged AS (
  SELECT *, (V3002 IS DISTINCT FROM '1' AND VD4002 IS DISTINCT FROM '1') AS neet FROM scoped
), agg AS (
  SELECT uf, ano,
    sum(w) AS w_all, sum(CASE WHEN neet THEN w END) AS n_all,
    sum(CASE WHEN age BETWEEN 15 AND 17 THEN w END) AS w_a, sum(CASE WHEN neet AND age BETWEEN 15 AND 17 THEN w END) AS n_a,
    sum(CASE WHEN age BETWEEN 18 AND 24 THEN w END) AS w_b, sum(CASE WHEN neet AND age BETWEEN 18 AND 24 THEN w END) AS n_b,
    sum(CASE WHEN age BETWEEN 25 AND 29 THEN w END) AS w_c, sum(CASE WHEN neet AND age BETWEEN 25 AND 29 THEN w END) AS n_c,
    sum(CASE WHEN sex = '1' THEN w END) AS w_h, sum(CASE WHEN neet AND sex = '1' THEN w END) AS n_h,
    sum(CASE WHEN sex = '2' THEN w END) AS w_m, sum(CASE WHEN neet AND sex = '2' THEN w END) AS n_m,
    sum(CASE WHEN neet AND VD4001 = '1' THEN w END) AS n_seek
  FROM flagged GROUP BY uf, ano
), rates AS (
  SELECT uf, ano,
    100.0 * n_all / nullif(w_all, 0) AS r_all, 100.0 * n_a / nullif(w_a, 0) AS r_a,
    100.0 * n_b / nullif(w_b, 0) AS r_b, 100.0 * n_c / nullif(w_c, 0) AS r_c,
    100.0 * n_h / nullif(w_h, 0) AS r_h, 100.0 * n_m / nullif(w_m, 0) AS r_m,
    round(CAST(CAST(100.0 * coalesce(n_seek, 0) / nullif(n_all, 0) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS seek
  FROM agg
)
SELECT uf, ano,
  coalesce(round(CAST(CAST(r_all AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS valor,
  coalesce(round(CAST(CAST(r_a AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS pct_15_17,
  coalesce(round(CAST(CAST(r_b AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS pct_18_24,
  coalesce(round(CAST(CAST(r_c AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS pct_25_29,
  coalesce(round(CAST(CAST(r_h AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS pct_homens,
  coalesce(round(CAST(CAST(r_m AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS pct_mulheres,
  coalesce(seek, 0.0) AS procurando,
  coalesce(round(CAST(CAST(100.0 - seek AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0) AS inativo
FROM rates

-- Adult-education enrolment articulated with vocational training, per scope and year.
WITH base AS (
  SELECT ano, sigla_uf,
    coalesce(quantidade_matricula_eja_medio, 0) AS em, coalesce(quantidade_matricula_eja_medio_nao_profissionalizante, 0) AS em_np,
    coalesce(quantidade_matricula_eja_fundamental, 0) AS ef, coalesce(quantidade_matricula_eja_fundamental_fic, 0) AS fic
  FROM escola WHERE ano BETWEEN 2020 AND 2024
), scoped AS (
  SELECT sigla_uf AS uf, * FROM base WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM base
), agg AS (
  SELECT uf, ano, sum(em) AS em, sum(em_np) AS em_np, sum(ef) AS ef, sum(fic) AS fic FROM scoped GROUP BY uf, ano
), a AS (
  SELECT uf, ano, em, ef, greatest(em - em_np, 0) AS art_em, fic AS art_ef FROM agg
)
SELECT uf, ano, CAST(art_em AS BIGINT) AS articulada_em, CAST(art_ef AS BIGINT) AS articulada_ef,
  CASE WHEN em = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (art_em / em) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS pct_em,
  CASE WHEN ef = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * (art_ef / ef) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS pct_ef,
  CASE WHEN em + ef = 0 THEN 0.0 ELSE round(CAST(CAST(100.0 * ((art_em + art_ef) / (em + ef)) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS valor,
  CAST(trunc(0.25 * (em + ef) - (art_em + art_ef)) AS BIGINT) AS gap_absoluto_2031
FROM a

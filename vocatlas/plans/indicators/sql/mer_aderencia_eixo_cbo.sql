-- Supply of vocational enrolment against technician hiring demand for the 13 technology axes.
WITH sup_rows AS (
  SELECT ano, sigla_uf, quantidade_matriculas AS q,
    CAST(trunc(TRY_CAST(id_curso_educacao_profissional AS BIGINT) / 1000) AS INTEGER) AS eixo
  FROM turma WHERE id_curso_educacao_profissional IS NOT NULL AND quantidade_matriculas IS NOT NULL
), sup_scoped AS (
  SELECT sigla_uf AS uf, * FROM sup_rows WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM sup_rows
), sup_year AS (SELECT uf, max(ano) AS ano FROM sup_scoped GROUP BY uf
), sup AS (
  SELECT s.uf, s.eixo, sum(q) AS mat FROM sup_scoped s JOIN sup_year y USING (uf, ano) GROUP BY s.uf, s.eixo
), sup_tot AS (SELECT uf, sum(mat) AS tot FROM sup GROUP BY uf
), dem_rows AS (
  SELECT sigla_uf,
    CASE cbo_2002 WHEN '351605' THEN 13 WHEN '354820' THEN 5 WHEN '325205' THEN 9 WHEN '325005' THEN 9 ELSE
      CASE substr(cbo_2002, 1, 3)
        WHEN '321' THEN 1 WHEN '322' THEN 1 WHEN '323' THEN 1 WHEN '324' THEN 1 WHEN '325' THEN 1 WHEN '326' THEN 1
        WHEN '311' THEN 3 WHEN '313' THEN 3 WHEN '317' THEN 6 WHEN '312' THEN 7 WHEN '318' THEN 7
        WHEN '374' THEN 10 WHEN '376' THEN 10 WHEN '314' THEN 11 WHEN '300' THEN 11 WHEN '301' THEN 12
        WHEN '351' THEN 4 WHEN '352' THEN 4 WHEN '353' THEN 4 WHEN '354' THEN 4 WHEN '391' THEN 4 END END AS eixo
  FROM caged
  WHERE saldo_movimentacao = 1 AND cbo_2002 LIKE '3%' AND cbo_2002 NOT LIKE '33%' AND ano = (SELECT max(ano) FROM caged)
), dem_scoped AS (
  SELECT sigla_uf AS uf, eixo FROM dem_rows WHERE sigla_uf IS NOT NULL AND eixo IS NOT NULL
  UNION ALL SELECT 'BR', eixo FROM dem_rows WHERE eixo IS NOT NULL
), dem AS (SELECT uf, eixo, count(*) AS adm FROM dem_scoped GROUP BY uf, eixo
), dem_tot AS (SELECT uf, sum(adm) AS tot FROM dem GROUP BY uf
), spine AS (
  SELECT u.uf, e.eixo FROM (VALUES ('AC'), ('AL'), ('AP'), ('AM'), ('BA'), ('CE'), ('DF'), ('ES'), ('GO'), ('MA'),
    ('MT'), ('MS'), ('MG'), ('PA'), ('PB'), ('PR'), ('PE'), ('PI'), ('RJ'), ('RN'), ('RS'), ('RO'), ('RR'), ('SC'),
    ('SP'), ('SE'), ('TO'), ('BR')) u(uf), range(1, 14) e(eixo)
), j AS (
  SELECT s.uf, CAST(s.eixo AS INTEGER) AS eixo, CAST(coalesce(p.mat, 0) AS BIGINT) AS mat, CAST(coalesce(d.adm, 0) AS BIGINT) AS adm,
    CASE WHEN st.tot > 0 THEN round(CAST(CAST(100.0 * (coalesce(p.mat, 0) / st.tot) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS oferta,
    CASE WHEN dt.tot > 0 THEN round(CAST(CAST(100.0 * (coalesce(d.adm, 0) / dt.tot) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS demanda
  FROM spine s LEFT JOIN sup p ON p.uf = s.uf AND p.eixo = s.eixo LEFT JOIN dem d ON d.uf = s.uf AND d.eixo = s.eixo
  LEFT JOIN sup_tot st ON st.uf = s.uf LEFT JOIN dem_tot dt ON dt.uf = s.uf
), g AS (
  SELECT *, (eixo IN (2, 8) OR (mat = 0 AND adm = 0)) AS sem,
    round(CAST(CAST(coalesce(oferta, 0.0) - coalesce(demanda, 0.0) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS gap
  FROM j
)
SELECT uf, eixo, mat AS matriculas, adm AS admissoes, oferta AS oferta_pct, demanda AS demanda_pct,
  CASE WHEN NOT sem THEN gap END AS gap_pp,
  CASE WHEN sem THEN 'sem_dado' WHEN gap > 5 THEN 'over_supply' WHEN gap < -5 THEN 'under_supply' ELSE 'match' END AS status
FROM g

-- Dropout of state upper-secondary schools with vocational enrolment against those without.
WITH j AS (
  SELECT e.ano, e.sigla_uf, coalesce(e.quantidade_matricula_medio, 0) AS medio, i.taxa_abandono_em AS ab,
    (coalesce(e.quantidade_matricula_profissional_tecnica, 0) + coalesce(e.quantidade_matricula_medio_tecnico, 0)) > 0 AS com
  FROM escola e JOIN indicadores i ON i.id_escola = e.id_escola AND i.ano = e.ano
  WHERE e.ano BETWEEN 2020 AND 2024 AND e.rede = '2' AND coalesce(e.quantidade_matricula_medio, 0) > 0
    AND i.rede = 'estadual' AND i.taxa_abandono_em IS NOT NULL
), scoped AS (
  SELECT sigla_uf AS uf, * FROM j WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM j
), agg AS (
  SELECT uf, ano,
    CAST(sum(CASE WHEN com THEN CAST(ab AS DECIMAL(18, 6)) * medio END) * 1000000 AS HUGEINT) AS cn,
    CAST(nullif(sum(CASE WHEN com THEN medio END), 0) AS HUGEINT) * 1000000 AS cd,
    CAST(sum(CASE WHEN NOT com THEN CAST(ab AS DECIMAL(18, 6)) * medio END) * 1000000 AS HUGEINT) AS sn,
    CAST(nullif(sum(CASE WHEN NOT com THEN medio END), 0) AS HUGEINT) * 1000000 AS sd
  FROM scoped GROUP BY uf, ano
), rates AS (
  SELECT uf, ano,
    (sign(cn) * ((2 * abs(cn) * 100 + cd) // (2 * cd)))::DOUBLE / 100 AS com_ept_pct,
    (sign(sn) * ((2 * abs(sn) * 100 + sd) // (2 * sd)))::DOUBLE / 100 AS sem_ept_pct
  FROM agg
)
SELECT uf, ano, com_ept_pct, sem_ept_pct,
  round(CAST(CAST(sem_ept_pct - com_ept_pct AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS diferenca_pp,
  com_ept_pct AS valor
FROM rates

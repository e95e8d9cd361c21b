-- Pass, fail and dropout rates of vocational schools weighted by vocational enrolment.
WITH sch AS (
  SELECT e.ano, e.sigla_uf, e.rede, e.id_escola,
    coalesce(e.quantidade_matricula_medio_tecnico, 0) + coalesce(e.quantidade_matricula_eja_medio_tecnico, 0) AS w,
    i.taxa_aprovacao_em AS ap, i.taxa_reprovacao_em AS rp, i.taxa_abandono_em AS ab
  FROM escola e LEFT JOIN indicadores i ON i.id_escola = e.id_escola AND i.ano = e.ano AND i.ano BETWEEN 2020 AND 2024
  WHERE e.ano BETWEEN 2020 AND 2024
    AND coalesce(e.quantidade_matricula_medio_tecnico, 0) + coalesce(e.quantidade_matricula_eja_medio_tecnico, 0) > 0
), scoped AS (
  SELECT sigla_uf AS uf, * FROM sch WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM sch
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM scoped UNION ALL SELECT 'rede_estadual', * FROM scoped WHERE rede = '2'
), agg AS (
  SELECT uf, recorte, ano,
    -- exact sums: rates as decimals scaled to integers of millionths
    CAST(sum(CAST(ap AS DECIMAL(18, 6)) * w) * 1000000 AS HUGEINT) AS n_ap,
    CAST(sum(CASE WHEN ap IS NOT NULL THEN w END) * 1000000 AS HUGEINT) AS d_ap,
    CAST(sum(CAST(rp AS DECIMAL(18, 6)) * w) * 1000000 AS HUGEINT) AS n_rp,
    CAST(sum(CASE WHEN rp IS NOT NULL THEN w END) * 1000000 AS HUGEINT) AS d_rp,
    CAST(sum(CAST(ab AS DECIMAL(18, 6)) * w) * 1000000 AS HUGEINT) AS n_ab,
    CAST(sum(CASE WHEN ab IS NOT NULL THEN w END) * 1000000 AS HUGEINT) AS d_ab
  FROM cuts GROUP BY uf, recorte, ano
)
SELECT uf, recorte, ano,
  CASE WHEN d_ap <> 0 THEN (sign(n_ap) * ((2 * abs(n_ap) * 100 + d_ap) // (2 * d_ap)))::DOUBLE / 100 END AS aprovacao,
  CASE WHEN d_rp <> 0 THEN (sign(n_rp) * ((2 * abs(n_rp) * 100 + d_rp) // (2 * d_rp)))::DOUBLE / 100 END AS reprovacao,
  CASE WHEN d_ab <> 0 THEN (sign(n_ab) * ((2 * abs(n_ab) * 100 + d_ab) // (2 * d_ab)))::DOUBLE / 100 END AS abandono,
  CASE WHEN d_ab <> 0 THEN (sign(n_ab) * ((2 * abs(n_ab) * 100 + d_ab) // (2 * d_ab)))::DOUBLE / 100 END AS valor
FROM agg

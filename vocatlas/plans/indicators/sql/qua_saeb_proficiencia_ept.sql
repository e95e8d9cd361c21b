-- State-network grade-12 scores in towns with vocational supply against towns without.
WITH scoped_all AS (
  SELECT sigla_uf AS uf, * FROM saeb UNION ALL SELECT 'BR', * FROM saeb
), years AS (SELECT uf, max(ano) AS ano FROM scoped_all GROUP BY uf
), served AS (
  SELECT DISTINCT id_municipio FROM escola
  WHERE id_municipio IS NOT NULL
    AND coalesce(quantidade_matricula_profissional_tecnica, 0) + coalesce(quantidade_matricula_medio_tecnico, 0) > 0
), rows AS (
  SELECT s.*, CASE WHEN disciplina IN ('MT', 'matematica', 'Matemática', 'MATEMATICA') THEN 'mat'
                   WHEN disciplina IN ('LP', 'lingua_portuguesa', 'portugues', 'PORTUGUES') THEN 'por' END AS subj
  FROM saeb s WHERE serie = 12 AND rede = 'estadual' AND media IS NOT NULL
), firsts AS (
  SELECT sigla_uf, ano, id_municipio, subj, min(disciplina COLLATE "C") AS disciplina
  FROM rows WHERE subj IS NOT NULL GROUP BY ALL
), kept AS (
  SELECT r.*, (v.id_municipio IS NOT NULL) AS ept
  FROM rows r JOIN firsts f ON r.sigla_uf = f.sigla_uf AND r.ano = f.ano AND r.id_municipio = f.id_municipio
                            AND r.subj = f.subj AND r.disciplina = f.disciplina
  LEFT JOIN served v ON v.id_municipio = r.id_municipio
), scoped AS (
  SELECT sigla_uf AS uf, * FROM kept WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM kept
), agg AS (
  SELECT y.uf, y.ano,
    CAST(sum(CASE WHEN subj = 'mat' AND ept THEN CAST(media AS DECIMAL(18, 6)) END) * 1000000 AS HUGEINT) AS mcs,
    CAST(nullif(count(*) FILTER (WHERE subj = 'mat' AND ept), 0) AS HUGEINT) * 1000000 AS mcn,
    CAST(sum(CASE WHEN subj = 'mat' AND NOT ept THEN CAST(media AS DECIMAL(18, 6)) END) * 1000000 AS HUGEINT) AS mss,
    CAST(nullif(count(*) FILTER (WHERE subj = 'mat' AND NOT ept), 0) AS HUGEINT) * 1000000 AS msn,
    CAST(sum(CASE WHEN subj = 'por' AND ept THEN CAST(media AS DECIMAL(18, 6)) END) * 1000000 AS HUGEINT) AS pcs,
    CAST(nullif(count(*) FILTER (WHERE subj = 'por' AND ept), 0) AS HUGEINT) * 1000000 AS pcn,
    CAST(sum(CASE WHEN subj = 'por' AND NOT ept THEN CAST(media AS DECIMAL(18, 6)) END) * 1000000 AS HUGEINT) AS pss,
    CAST(nullif(count(*) FILTER (WHERE subj = 'por' AND NOT ept), 0) AS HUGEINT) * 1000000 AS psn
  FROM years y LEFT JOIN scoped s ON s.uf = y.uf AND s.ano = y.ano GROUP BY y.uf, y.ano
), d AS (
  -- exact differences of means as numerator / denominator
  SELECT *, mcs * msn - mss * mcn AS dmn, mcn * msn AS dmd, pcs * psn - pss * pcn AS dpn, pcn * psn AS dpd FROM agg
), v AS (
  SELECT *,
    CASE WHEN dmd IS NOT NULL AND dpd IS NOT NULL THEN dmn * dpd + dpn * dmd
         WHEN dmd IS NOT NULL THEN dmn ELSE dpn END AS vn,
    CASE WHEN dmd IS NOT NULL AND dpd IS NOT NULL THEN 2 * dmd * dpd
         WHEN dmd IS NOT NULL THEN dmd ELSE dpd END AS vd
  FROM d
)
SELECT uf, ano,
  (sign(mcs) * ((2 * abs(mcs) * 10 + mcn) // (2 * mcn)))::DOUBLE / 10 AS mat_com_ept,
  (sign(mss) * ((2 * abs(mss) * 10 + msn) // (2 * msn)))::DOUBLE / 10 AS mat_sem_ept,
  (sign(dmn) * ((2 * abs(dmn) * 10 + dmd) // (2 * dmd)))::DOUBLE / 10 AS mat_diferenca,
  (sign(pcs) * ((2 * abs(pcs) * 10 + pcn) // (2 * pcn)))::DOUBLE / 10 AS por_com_ept,
  (sign(pss) * ((2 * abs(pss) * 10 + psn) // (2 * psn)))::DOUBLE / 10 AS por_sem_ept,
  (sign(dpn) * ((2 * abs(dpn) * 10 + dpd) // (2 * dpd)))::DOUBLE / 10 AS por_diferenca,
  (sign(vn) * ((2 * abs(vn) * 10 + vd) // (2 * vd)))::DOUBLE / 10 AS valor
FROM v

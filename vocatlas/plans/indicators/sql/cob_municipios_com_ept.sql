-- Percent of the directory's towns with a vocational school, per scope, cut and year.
WITH base AS (
  SELECT ano, sigla_uf, rede, id_municipio FROM escola
  WHERE ano BETWEEN 2020 AND 2024
    AND coalesce(quantidade_matricula_medio_tecnico, 0) + coalesce(quantidade_matricula_eja_medio_tecnico, 0) > 0
), scoped AS (
  SELECT sigla_uf AS uf, * FROM base WHERE sigla_uf IS NOT NULL
  UNION ALL SELECT 'BR', * FROM base
), cuts AS (
  SELECT 'total_estado' AS recorte, * FROM scoped
  UNION ALL SELECT 'rede_estadual', * FROM scoped WHERE rede = '2'
), served AS (
  SELECT uf, recorte, ano, count(DISTINCT id_municipio) AS municipios_com_ept FROM cuts GROUP BY uf, recorte, ano
), towns AS (
  SELECT sigla_uf AS uf, count(DISTINCT id_municipio) AS n FROM municipio GROUP BY sigla_uf
  UNION ALL SELECT 'BR', count(DISTINCT id_municipio) FROM municipio
)
SELECT s.uf, s.recorte, s.ano, s.municipios_com_ept, coalesce(t.n, 0) AS total_municipios,
  CASE WHEN coalesce(t.n, 0) > 0
       THEN round(CAST(CAST(100.0 * (s.municipios_com_ept / t.n) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END AS valor
FROM served s LEFT JOIN towns t ON s.uf = t.uf

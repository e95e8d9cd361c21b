-- Share of upper-secondary enrolment in towns with vocational supply, and the five largest towns without it.
WITH scoped AS (
  SELECT sigla_uf AS uf, * FROM escola WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM escola
), latest AS (SELECT uf, max(ano) AS ano FROM scoped GROUP BY uf
), towns AS (
  SELECT s.uf, s.id_municipio, sum(coalesce(s.quantidade_matricula_medio, 0)) AS em,
    sum(coalesce(s.quantidade_matricula_profissional_tecnica, 0) + coalesce(s.quantidade_matricula_medio_tecnico, 0)
        + coalesce(s.quantidade_matricula_eja_medio_tecnico, 0)) AS ept
  FROM scoped s JOIN latest l ON s.uf = l.uf AND s.ano = l.ano
  WHERE s.id_municipio IS NOT NULL GROUP BY s.uf, s.id_municipio
), named AS (
  SELECT t.*, m.nome FROM towns t JOIN municipio m ON m.id_municipio = t.id_municipio
), agg AS (
  SELECT uf, sum(em) FILTER (WHERE ept > 0) AS served, sum(em) AS total,
    list({'municipio': coalesce(trim(nome), '—'), 'pop_em_proxy': CAST(em AS BIGINT)} ORDER BY em DESC, id_municipio)
      FILTER (WHERE ept = 0 AND em > 0) AS unserved
  FROM named GROUP BY uf
)
SELECT l.uf, l.ano,
  CASE WHEN coalesce(a.total, 0) = 0 THEN 0.0
       ELSE round(CAST(CAST(100.0 * (coalesce(a.served, 0) / a.total) AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE END AS valor,
  coalesce(a.unserved[1:5], []) AS top5_sem_oferta
FROM latest l LEFT JOIN agg a ON a.uf = l.uf

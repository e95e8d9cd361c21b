-- NEET rates with their sampling margins and the positions that each state could hold.
WITH base AS (
  SELECT sigla_uf AS uf, ano, V1028 AS w, CASE WHEN V3002 IS DISTINCT FROM '1' AND VD4002 IS DISTINCT FROM '1' THEN 1 ELSE 0 END AS y
  FROM pnad WHERE ano BETWEEN 2020 AND 2025 AND V2009 BETWEEN 15 AND 29 AND V1028 IS NOT NULL AND sigla_uf IS NOT NULL
), rates AS (SELECT uf, ano, count(*) AS n, sum(w) AS w, sum(w * y) / sum(w) AS p FROM base GROUP BY uf, ano HAVING sum(w) > 0
), spread AS (
  SELECT r.uf, r.ano, r.n, 100 * r.p AS valor,
    CASE WHEN r.n >= 50 THEN 196 * sqrt(sum((b.w * (b.y - r.p)) ^ 2)) / r.w END AS margem
  FROM rates r JOIN base b USING (uf, ano) GROUP BY r.uf, r.ano, r.n, r.w, r.p
), span AS (SELECT *, coalesce(valor - margem, 0) AS low, coalesce(valor + margem, 100) AS high FROM spread
)
SELECT a.uf, a.ano, a.n AS n_amostra, a.valor, a.margem,
  (1 + count(*) FILTER (WHERE b.valor < a.valor))::INTEGER AS posicao,
  (1 + count(*) FILTER (WHERE b.high < a.low))::INTEGER AS melhor_posicao,
  (count(*) - count(*) FILTER (WHERE b.low > a.high))::INTEGER AS pior_posicao
FROM span a JOIN span b USING (ano) GROUP BY a.uf, a.ano, a.n, a.valor, a.margem

WITH u(uf) AS (
  VALUES ('AC'), ('AL'), ('AP'), ('AM'), ('BA'), ('CE'), ('DF'), ('ES'), ('GO'), ('MA'), ('MT'), ('MS'), ('MG'), ('PA'), ('PB'), ('PR'), ('PE'), ('PI'), ('RJ'), ('RN'), ('RS'), ('RO'), ('RR'), ('SC'), ('SP'), ('SE'), ('TO')
), p AS (
  SELECT sigla_uf AS uf, sum(V1028) AS w, count(V1028) AS n FROM pnad
  WHERE ano = 2024 AND V2009 >= 15 AND V2009 <= 29 GROUP BY 1
)
SELECT uf, coalesce(w / (SELECT count(DISTINCT trimestre) FROM pnad WHERE ano = 2024) / 1000000, 0.0) AS pop_15_29,
       coalesce(n, 0) AS n_amostra
FROM u LEFT JOIN p USING (uf)

-- Distinct mesoregions and towns per state of the town directory.
SELECT sigla_uf, count(DISTINCT id_mesorregiao) AS n_mesorregioes, count(*) AS n_municipios
FROM municipio GROUP BY sigla_uf

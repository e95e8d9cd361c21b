-- Every register movement of the 27 states over 2015-2026, columns as stored.
SELECT * FROM caged
WHERE sigla_uf IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA', 'PB', 'PR',
                   'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO')
  AND ano BETWEEN 2015 AND 2026

SELECT coluna, valor,
       first_value(valor) OVER (
           PARTITION BY coluna, trim(regexp_replace(lower(valor), '[ \t\n\r]+', ' ', 'g'), ' ')
           ORDER BY count(*) DESC, valor) AS sugestao,
       count(*) AS linhas, max(ingest_date) AS ultimo_lote
FROM (SELECT 'uf' AS coluna, uf AS valor, ingest_date FROM clientes_raw
      UNION ALL SELECT 'categoria', categoria, ingest_date FROM produtos_raw)
GROUP BY coluna, valor
QUALIFY valor <> sugestao

SELECT tabela, data AS particao,
       CASE WHEN tabela LIKE '%raw' THEN 'csv'
            WHEN tabela = 'pedidos_rejeitados' THEN 'json' ELSE 'parquet' END AS formato,
       CASE WHEN tabela LIKE '%raw' THEN 'ingest_date' ELSE 'data' END AS coluna_particao,
       count(*) AS linhas
FROM stored_rows
GROUP BY tabela, data

WITH matched AS (
    SELECT ingest_date, erro, if(quantidade > 0, 1, 0)
           * (SELECT count(*) FROM csv_records c WHERE c.entidade = 'clientes'
              AND c.ingest_date = o.ingest_date AND c.cliente_id = o.cliente_id)
           * (SELECT count(*) FROM csv_records p WHERE p.entidade = 'produtos'
              AND p.ingest_date = o.ingest_date AND p.product_id = o.product_id) AS silver_rows
    FROM csv_records o
    WHERE entidade = 'pedidos'
)
SELECT count(silver_rows) AS total_registros, count(erro) AS total_ilegiveis,
       count(*) FILTER (erro IS NULL AND silver_rows = 0) AS total_rejeitados,
       coalesce(sum(silver_rows), 0)::BIGINT AS total_validos,
       if(total_registros = total_ilegiveis + total_rejeitados + total_validos, 'OK', 'DIVERGENCIA')
           AS conciliacao,
       ingest_date AS data
FROM (SELECT DISTINCT ingest_date FROM registros_csv) LEFT JOIN matched USING (ingest_date)
GROUP BY ingest_date

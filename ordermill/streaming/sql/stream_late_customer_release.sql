SELECT *
FROM (SELECT o.*,
             (SELECT min(data) FROM clientes c
              WHERE c.cliente_id = o.cliente_id AND try_cast(data AS DATE)::VARCHAR = data
                AND try_cast(data AS DATE) - try_cast(o.ingest_date AS DATE) BETWEEN 0 AND 14)
                 AS liberado_em
      FROM pedidos_raw o
      WHERE cliente_id <> '' AND length(ingest_date) = 10
        AND try_cast(ingest_date AS DATE)::VARCHAR = ingest_date)
WHERE liberado_em IS DISTINCT FROM ingest_date

WITH snapshots AS (
    SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS n
    FROM clientes_raw GROUP BY ingest_date
), listed AS (
    SELECT * FROM clientes_raw JOIN snapshots USING (ingest_date)
    WHERE cliente_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY n, cliente_id ORDER BY uf DESC NULLS LAST, nome_cliente DESC NULLS LAST)
), runs AS (
    SELECT cliente_id, nome_cliente, uf, min(ingest_date) AS valido_de, max(n) + 1 AS n
    FROM (SELECT *,
                 n - row_number() OVER (PARTITION BY cliente_id, nome_cliente, uf ORDER BY n) AS run
          FROM listed)
    GROUP BY cliente_id, nome_cliente, uf, run
)
SELECT cliente_id, row_number() OVER (PARTITION BY cliente_id ORDER BY valido_de)::INT AS versao,
       nome_cliente, uf, valido_de, ingest_date AS valido_ate, ingest_date IS NULL AS atual
FROM runs LEFT JOIN snapshots USING (n)

WITH listed AS (
    SELECT * FROM clientes_raw
    WHERE cliente_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ingest_date, cliente_id
        ORDER BY uf DESC NULLS LAST, nome_cliente DESC NULLS LAST)
), carried_over AS (
    SELECT next_date AS ingest_date, cliente_id, nome_cliente, uf
    FROM listed
    JOIN (SELECT ingest_date, lead(ingest_date) OVER (ORDER BY ingest_date) AS next_date
          FROM clientes_raw GROUP BY ingest_date) USING (ingest_date)
    WHERE next_date IS NOT NULL
)
SELECT ingest_date, cliente_id,
       CASE WHEN a.cliente_id IS NULL THEN 'I' WHEN b.cliente_id IS NULL THEN 'D' ELSE 'U' END
           AS operacao,
       a.nome_cliente AS nome_antes, a.uf AS uf_antes,
       b.nome_cliente AS nome_depois, b.uf AS uf_depois
FROM carried_over a FULL JOIN listed b USING (ingest_date, cliente_id)
WHERE operacao <> 'U'
   OR nome_antes IS DISTINCT FROM nome_depois OR uf_antes IS DISTINCT FROM uf_depois

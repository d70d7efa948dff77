SELECT cliente_id, nome_cliente, uf,
       min(ingest_date) OVER (PARTITION BY cliente_id) AS primeiro_lote, ingest_date AS ultimo_lote
FROM clientes_raw
WHERE cliente_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cliente_id
    ORDER BY ingest_date DESC, uf DESC NULLS LAST, nome_cliente DESC NULLS LAST)

SELECT product_id, nome_produto, categoria, preco,
       min(ingest_date) OVER (PARTITION BY product_id) AS primeiro_lote, ingest_date AS ultimo_lote,
       ingest_date = (SELECT max(ingest_date) FROM produtos_raw) AS ativo
FROM produtos_raw
WHERE product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY ingest_date DESC, preco DESC NULLS LAST, categoria DESC NULLS LAST,
             nome_produto DESC NULLS LAST)

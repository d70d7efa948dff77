SELECT pedido_id, product_id, count(*) AS linhas, count(DISTINCT ingest_date) AS lotes,
       min(ingest_date) AS primeiro_lote, max(ingest_date) AS ultimo_lote,
       count(DISTINCT (cliente_id, quantidade, data_pedido)) AS versoes
FROM pedidos_raw
WHERE pedido_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY pedido_id, product_id
HAVING linhas > 1

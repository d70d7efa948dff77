SELECT 'clientes_raw' AS tabela, ingest_date, cliente_id AS chave, count(*) AS linhas,
       count(DISTINCT (nome_cliente, uf)) AS versoes,
       (SELECT count(*) FROM pedidos o
        WHERE o.data = c.ingest_date AND o.cliente_id = c.cliente_id) AS linhas_pedido
FROM clientes_raw c WHERE cliente_id <> '' GROUP BY ingest_date, cliente_id HAVING linhas > 1
UNION ALL
SELECT 'produtos_raw', ingest_date, product_id, count(*) AS linhas,
       count(DISTINCT (nome_produto, categoria, preco)),
       (SELECT count(*) FROM pedidos o WHERE o.data = p.ingest_date AND o.product_id = p.product_id)
FROM produtos_raw p WHERE product_id <> '' GROUP BY ingest_date, product_id HAVING linhas > 1

SELECT tabela, ingest_date, coluna, count(*) AS linhas,
       count(*) - count(texto) - count(numero) AS nulos,
       count(DISTINCT texto) + count(DISTINCT numero) AS distintos,
       max(length(texto))::INT AS maior_comprimento,
       min(numero) FILTER (isfinite(numero)) AS minimo,
       max(numero) FILTER (isfinite(numero)) AS maximo
FROM (SELECT 'pedidos_raw' AS tabela, ingest_date,
             unnest(['quantidade', 'pedido_id', 'cliente_id', 'product_id', 'data_pedido'])
                 AS coluna,
             unnest([NULL, pedido_id, cliente_id, product_id, data_pedido]) AS texto,
             unnest([quantidade::DOUBLE]) AS numero
      FROM pedidos_raw
      UNION ALL
      SELECT 'produtos_raw', ingest_date,
             unnest(['preco', 'product_id', 'nome_produto', 'categoria']),
             unnest([NULL, product_id, nome_produto, categoria]), unnest([preco])
      FROM produtos_raw
      UNION ALL
      SELECT 'clientes_raw', ingest_date, unnest(['cliente_id', 'nome_cliente', 'uf']),
             unnest([cliente_id, nome_cliente, uf]), NULL
      FROM clientes_raw)
GROUP BY tabela, ingest_date, coluna

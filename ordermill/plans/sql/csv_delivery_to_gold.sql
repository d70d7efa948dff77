SELECT c.uf, p.categoria, sum(o.quantidade)::BIGINT AS quantidade_total,
       sum(coalesce(round_even(o.quantidade * p.preco * 100, 0) / 100, 0)::VARCHAR::DECIMAL(38, 2))
           ::DOUBLE AS valor_total_vendas,
       count(DISTINCT o.pedido_id) AS qtd_pedidos,
       round_even(valor_total_vendas / nullif(qtd_pedidos, 0) * 100, 0) / 100 AS ticket_medio,
       ingest_date AS data
FROM (FROM csv_records WHERE entidade = 'pedidos') o
JOIN (SELECT ingest_date, cliente_id, uf FROM csv_records WHERE entidade = 'clientes') c
    USING (ingest_date, cliente_id)
JOIN (FROM csv_records WHERE entidade = 'produtos') p USING (ingest_date, product_id)
WHERE o.quantidade > 0 AND c.uf IS NOT NULL AND p.categoria IS NOT NULL
GROUP BY ingest_date, c.uf, p.categoria

SELECT q.pedido_id, q.data_pedido, q.cliente_id, c.nome_cliente, c.uf, q.product_id,
       p.nome_produto, p.categoria, q.quantidade::BIGINT AS quantidade, p.preco,
       CASE WHEN isfinite(p.preco) THEN round_even(q.quantidade * p.preco * 100, 0) / 100 END
           AS valor_total,
       q.data, c.data AS recuperado_em
FROM quarantine q
JOIN clientes c ON c.cliente_id = q.cliente_id AND c.data > q.data
JOIN produtos p ON p.product_id = q.product_id AND p.data = c.data
WHERE q.quantidade > 0
QUALIFY c.data = min(c.data) OVER (PARTITION BY q.data, q.cliente_id, q.product_id)

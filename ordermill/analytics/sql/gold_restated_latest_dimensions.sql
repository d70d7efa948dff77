SELECT data, c.uf, p.categoria, sum(quantidade)::BIGINT AS quantidade_total,
       sum(valor)::DOUBLE AS valor_total_vendas, count(DISTINCT pedido_id) AS qtd_pedidos,
       round_even(valor_total_vendas / nullif(qtd_pedidos, 0) * 100, 0) / 100 AS ticket_medio,
       count(*) FILTER (s.uf IS DISTINCT FROM c.uf OR s.categoria IS DISTINCT FROM p.categoria)
           AS linhas_movidas
FROM sales s
JOIN (SELECT cliente_id, first(uf ORDER BY data DESC, uf DESC) AS uf
      FROM clientes WHERE uf IS NOT NULL GROUP BY cliente_id) c USING (cliente_id)
JOIN (SELECT product_id, first(categoria ORDER BY data DESC, categoria DESC) AS categoria
      FROM produtos WHERE categoria IS NOT NULL GROUP BY product_id) p USING (product_id)
GROUP BY data, c.uf, p.categoria

SELECT data, ['uf_categoria', 'uf', 'categoria', 'total'][grouping(uf, categoria) + 1] AS nivel,
       uf, categoria, sum(quantidade)::BIGINT AS quantidade_total,
       sum(valor)::DOUBLE AS valor_total_vendas, count(DISTINCT pedido_id) AS qtd_pedidos,
       round_even(valor_total_vendas / nullif(qtd_pedidos, 0) * 100, 0) / 100 AS ticket_medio
FROM sales
WHERE uf IS NOT NULL AND categoria IS NOT NULL
GROUP BY data, CUBE (uf, categoria)

SELECT cliente_id, ultima_compra, qtd_pedidos, valor::DOUBLE AS receita,
       (1 + 5 * (rank() OVER (ORDER BY ultima_compra) - 1) // count(*) OVER ())::INT AS nota_r,
       (1 + 5 * (rank() OVER (ORDER BY qtd_pedidos) - 1) // count(*) OVER ())::INT AS nota_f,
       (1 + 5 * (rank() OVER (ORDER BY valor) - 1) // count(*) OVER ())::INT AS nota_m
FROM (SELECT cliente_id, max(dia) AS ultima_compra, count(DISTINCT pedido_id) AS qtd_pedidos,
             sum(valor) AS valor
      FROM sales WHERE dia IS NOT NULL GROUP BY cliente_id)

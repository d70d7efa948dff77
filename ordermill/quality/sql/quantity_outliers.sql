SELECT data, pedido_id, cliente_id, product_id, quantidade, valor_total, mediana
FROM silver
JOIN (SELECT product_id, list(quantidade ORDER BY quantidade)[(count(*) + 1) // 2] AS mediana
      FROM silver GROUP BY product_id) USING (product_id)
WHERE quantidade > 30 * mediana

WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS pedidos FROM baskets
)
SELECT a.product_id AS produto_a, b.product_id AS produto_b, count(*) AS pedidos_juntos,
       a.pedidos AS pedidos_a, b.pedidos AS pedidos_b,
       pedidos_juntos / pedidos_a AS confianca_ab, pedidos_juntos / pedidos_b AS confianca_ba,
       pedidos_juntos * (SELECT count(DISTINCT pedido_id) FROM baskets) / (pedidos_a * pedidos_b)
           AS lift
FROM members a JOIN members b ON a.pedido_id = b.pedido_id AND a.product_id < b.product_id
GROUP BY produto_a, produto_b, pedidos_a, pedidos_b
HAVING pedidos_juntos >= 3

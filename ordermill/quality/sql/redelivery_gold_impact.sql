WITH bought AS MATERIALIZED (
    FROM (SELECT true AS resent, nullif(pedido_id, '') AS pedido_id, cliente_id, product_id,
                 quantidade, data_pedido, ingest_date AS data
          FROM pedidos_reenvio
          UNION ALL
          SELECT false, * FROM pedidos WHERE data IN (SELECT ingest_date FROM pedidos_reenvio))
    JOIN clientes USING (data, cliente_id)
), totals AS (
    SELECT data, uf, categoria, sum(if(resent, 0, quantidade))::BIGINT AS quantidade_antes,
           count(DISTINCT pedido_id) FILTER (NOT resent) AS pedidos_antes,
           sum(if(resent, 0, valor)) AS receita_antes,
           sum(if(resent, quantidade, 0))::BIGINT AS quantidade_depois,
           count(DISTINCT pedido_id) FILTER (resent) AS pedidos_depois,
           sum(if(resent, valor, 0)) AS receita_depois
    FROM (SELECT *, if(isfinite(preco), round_even(quantidade * preco * 100, 0) / 100, 0)
                        ::VARCHAR::DECIMAL(38, 2) AS valor
          FROM bought JOIN produtos USING (data, product_id))
    WHERE quantidade > 0 AND uf IS NOT NULL AND categoria IS NOT NULL
    GROUP BY data, uf, categoria
)
SELECT * REPLACE (receita_antes::DOUBLE AS receita_antes, receita_depois::DOUBLE AS receita_depois),
       (receita_depois - receita_antes)::DOUBLE AS diferenca
FROM totals
WHERE quantidade_antes <> quantidade_depois OR pedidos_antes <> pedidos_depois OR diferenca <> 0

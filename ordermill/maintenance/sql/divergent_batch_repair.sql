WITH bought AS MATERIALIZED (
    SELECT * FROM pedidos JOIN (
        FROM clientes QUALIFY 1 = row_number() OVER (
            PARTITION BY data, cliente_id ORDER BY uf DESC NULLS LAST, nome_cliente DESC NULLS LAST)
    ) c USING (data, cliente_id) WHERE quantidade > 0
), mended AS (
    SELECT uf, categoria, sum(quantidade)::BIGINT AS quantidade_total,
           sum(CASE WHEN isfinite(preco) THEN round_even(quantidade * preco * 100, 0) / 100
                    ELSE 0 END::VARCHAR::DECIMAL(38, 2))::DOUBLE AS valor_total_vendas,
           count(DISTINCT pedido_id) AS qtd_pedidos, data
    FROM bought JOIN (
        FROM produtos QUALIFY 1 = row_number() OVER (
            PARTITION BY data, product_id ORDER BY preco DESC NULLS LAST, categoria DESC NULLS LAST)
    ) p USING (data, product_id)
    GROUP BY data, uf, categoria
)
SELECT data, uf, categoria, m.quantidade_total, m.valor_total_vendas, m.qtd_pedidos,
       round_even(m.valor_total_vendas / nullif(m.qtd_pedidos, 0) * 100, 0) / 100 AS ticket_medio,
       total_raw <> total_validos + total_rejeitados AS reparado,
       gold.valor_total_vendas AS valor_antes
FROM mended m JOIN gold USING (data, uf, categoria) JOIN batches USING (data)

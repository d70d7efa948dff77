SELECT 'silver' AS destino, data, pedido_id, cliente_id, product_id, quantidade, data_pedido,
       uf, categoria, valor_total, NULL AS motivo_rejeicao
FROM silver
UNION ALL
SELECT 'quarentena', data, pedido_id, cliente_id, product_id, quantidade, data_pedido,
       NULL, NULL, NULL, motivo_rejeicao
FROM quarantine

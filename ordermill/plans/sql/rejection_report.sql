SELECT pedido_id, quantidade, cliente_id, product_id, motivo_rejeicao
FROM quarantine
WHERE data = (FROM newest)

SELECT data, pedido_id, s.product_id, data_pedido, quantidade, valor_total,
       p.ingest_date AS lote_preco, p.preco AS preco_na_data,
       round_even(quantidade * p.preco * 100, 0) / 100 AS valor_na_data
FROM (SELECT *, CASE WHEN dia IS NOT NULL THEN data_pedido END AS usable FROM sales) s
ASOF LEFT JOIN prices p ON p.product_id = s.product_id AND s.usable >= p.ingest_date

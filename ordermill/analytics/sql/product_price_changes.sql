SELECT product_id, ingest_date, lag(ingest_date) OVER history AS lote_anterior,
       lag(preco) OVER history AS preco_anterior, preco,
       CASE WHEN preco_anterior > 0 THEN (preco - preco_anterior) / preco_anterior END AS variacao
FROM prices
WINDOW history AS (PARTITION BY product_id ORDER BY ingest_date)
QUALIFY preco <> preco_anterior

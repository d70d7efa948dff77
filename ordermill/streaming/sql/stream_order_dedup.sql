SELECT DISTINCT * EXCLUDE (ingest_date) FROM pedidos_raw WHERE pedido_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (ingest_date) FROM pedidos_raw WHERE pedido_id IS NULL

SELECT * RENAME (data AS ingest_date) FROM pedidos WHERE data = (FROM newest)

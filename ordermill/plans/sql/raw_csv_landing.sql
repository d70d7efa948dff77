SELECT entidade, data AS ingest_date, * EXCLUDE (entidade, data)
FROM (SELECT 'pedidos' AS entidade, * FROM pedidos
      UNION ALL BY NAME SELECT 'clientes' AS entidade, * FROM clientes
      UNION ALL BY NAME SELECT 'produtos' AS entidade, * FROM produtos)

SELECT coluna, valor, count(*) AS linhas, count(DISTINCT data) AS lotes,
       min(data) AS primeiro_lote, max(data) AS ultimo_lote, bool_or(listed) AS em_outro_lote
FROM (SELECT 'cliente_id' AS coluna, cliente_id AS valor, data,
             EXISTS (FROM clientes c WHERE c.cliente_id = q.cliente_id) AS listed
      FROM quarantine q WHERE motivo_rejeicao LIKE '%cliente_id inexistente%'
      UNION ALL
      SELECT 'product_id', product_id, data,
             EXISTS (FROM produtos p WHERE p.product_id = q.product_id)
      FROM quarantine q WHERE motivo_rejeicao LIKE '%product_id inexistente%')
GROUP BY coluna, valor

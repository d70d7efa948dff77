SELECT data, pedido_id, count(*) FILTER (layer = 'raw') AS total_raw,
       count(*) FILTER (layer = 'silver') AS total_validos,
       count(*) FILTER (layer = 'quarantine') AS total_rejeitados,
       total_validos + total_rejeitados - total_raw AS diferenca
FROM (SELECT 'raw' AS layer, data, pedido_id FROM pedidos
      UNION ALL SELECT 'silver', data, pedido_id FROM silver
      UNION ALL SELECT 'quarantine', data, pedido_id FROM quarantine)
GROUP BY data, pedido_id
HAVING diferenca <> 0

SELECT pedido_id,
       CASE WHEN datas = 1 THEN 'cliente' WHEN clientes = 1 THEN 'data' ELSE 'ambos' END
           AS divergencia,
       * EXCLUDE (pedido_id)
FROM (
    SELECT pedido_id, count(DISTINCT coalesce(cliente_id, '')) AS clientes,
           count(DISTINCT coalesce(data_pedido, '')) AS datas, count(*) AS linhas,
           min(data) AS primeiro_lote, max(data) AS ultimo_lote
    FROM pedidos WHERE pedido_id IS NOT NULL GROUP BY pedido_id
)
WHERE clientes > 1 OR datas > 1

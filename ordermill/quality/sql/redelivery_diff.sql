SELECT *, if(vezes_depois > vezes_antes, 'incluida', 'removida') AS mudanca
FROM (SELECT ingest_date, pedido_id, cliente_id, product_id, quantidade, data_pedido,
             count(*) FILTER (NOT resent) AS vezes_antes, count(*) FILTER (resent) AS vezes_depois
      FROM (SELECT *, true AS resent FROM pedidos_reenvio
            UNION ALL
            SELECT *, false FROM pedidos_raw
            WHERE ingest_date IN (SELECT ingest_date FROM pedidos_reenvio))
      GROUP BY ALL)
WHERE vezes_antes <> vezes_depois

SELECT data, total_raw,
       CASE WHEN NOT broken THEN total_validos END AS total_validos,
       CASE WHEN NOT broken THEN total_rejeitados END AS total_rejeitados,
       CASE WHEN NOT broken THEN linhas_gold END AS linhas_gold,
       CASE WHEN broken THEN 'FALHA'
            WHEN total_raw = total_validos + total_rejeitados THEN 'OK'
            ELSE 'DIVERGENCIA' END AS status
FROM (SELECT *, data IN (SELECT data FROM pedidos WHERE quantidade IS NULL) AS broken FROM batches)

SELECT * EXCLUDE (linhas_gold), total_validos + total_rejeitados AS total_processado,
       if(total_processado = total_raw, 'OK', 'DIVERGENCIA') AS conciliacao
FROM batches
WHERE total_raw > 0

SELECT *
FROM (SELECT data, pedido_id, count(*) - count(motivo_rejeicao) AS linhas_aceitas,
             count(motivo_rejeicao) AS linhas_rejeitadas
      FROM checked GROUP BY ALL)
JOIN (SELECT data, pedido_id, sum(valor)::DOUBLE AS valor_aceito FROM sales GROUP BY ALL)
    USING (data, pedido_id)
WHERE linhas_rejeitadas > 0

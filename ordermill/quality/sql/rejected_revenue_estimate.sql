SELECT data, motivo_rejeicao, count(*) AS linhas, count(valor) AS linhas_valoradas,
       coalesce(sum(valor::VARCHAR::DECIMAL(38, 2)), 0)::DOUBLE AS valor_estimado
FROM (SELECT data, motivo_rejeicao,
             if(quantidade > 0, round_even(quantidade * preco * 100, 0) / 100, NULL) AS valor
      FROM quarantine q
      ASOF LEFT JOIN prices p ON p.product_id = q.product_id AND q.data >= p.ingest_date)
GROUP BY data, motivo_rejeicao

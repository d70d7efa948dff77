SELECT ingest_date, product_id, preco, preco_usual,
       CASE WHEN preco IS NULL OR NOT isfinite(preco) THEN 'ausente'
            WHEN preco <= 0 THEN 'nao_positivo'
            WHEN preco > preco_usual * 5 THEN 'alto'
            WHEN preco * 5 < preco_usual THEN 'baixo' END AS motivo
FROM produtos_raw
LEFT JOIN (SELECT product_id, list(preco ORDER BY preco)[(count(*) + 1) // 2] AS preco_usual
           FROM prices WHERE preco > 0 GROUP BY product_id) USING (product_id)
WHERE product_id <> '' AND motivo IS NOT NULL

SELECT categoria, count(DISTINCT product_id) AS produtos, count(*) AS observacoes,
       sum(x * y) / sum(x * x) AS elasticidade
FROM (SELECT categoria, product_id, ln(preco) - avg(ln(preco)) OVER product AS x,
             ln(sum(quantidade)) - avg(ln(sum(quantidade))) OVER product AS y
      FROM silver
      WHERE categoria IS NOT NULL AND isfinite(preco) AND preco > 0
      GROUP BY categoria, product_id, data, preco
      WINDOW product AS (PARTITION BY categoria, product_id)
      QUALIFY count(DISTINCT preco) OVER product > 1)
GROUP BY categoria

SELECT product_id, valor::DOUBLE AS receita, posicao,
       so_far::DOUBLE / total::DOUBLE AS participacao_acumulada,
       CASE WHEN (so_far - valor) * 100 < total * 80 THEN 'A'
            WHEN (so_far - valor) * 100 < total * 95 THEN 'B' ELSE 'C' END AS classe
FROM (SELECT *, row_number() OVER ranking AS posicao, sum(valor) OVER ranking AS so_far,
             sum(valor) OVER () AS total
      FROM (SELECT product_id, sum(valor) AS valor FROM sales GROUP BY product_id)
      WHERE valor > 0
      WINDOW ranking AS (ORDER BY valor DESC, product_id))

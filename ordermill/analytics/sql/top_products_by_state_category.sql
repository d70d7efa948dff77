SELECT uf, categoria,
       row_number() OVER (PARTITION BY uf, categoria ORDER BY valor DESC, product_id)::INT
           AS posicao,
       product_id, quantidade_total, valor::DOUBLE AS receita,
       CASE WHEN in_group > 0 THEN receita / in_group::DOUBLE END AS participacao
FROM (SELECT uf, categoria, product_id, sum(quantidade)::BIGINT AS quantidade_total,
             sum(valor) AS valor, sum(sum(valor)) OVER (PARTITION BY uf, categoria) AS in_group
      FROM sales
      WHERE uf IS NOT NULL AND categoria IS NOT NULL
      GROUP BY uf, categoria, product_id)
QUALIFY posicao <= 5

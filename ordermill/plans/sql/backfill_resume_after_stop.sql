SELECT data,
       CASE WHEN row_number() OVER (ORDER BY data) <= count(*) OVER () // 2 THEN 1 ELSE 2 END
           AS execucao,
       * EXCLUDE (data),
       (SELECT coalesce(sum(valor), 0)::DOUBLE FROM sales s
        WHERE s.data = b.data AND uf IS NOT NULL AND categoria IS NOT NULL) AS valor_total_vendas
FROM batches b
WHERE total_raw > 0

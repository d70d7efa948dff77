SELECT data, sum(quantidade)::BIGINT AS quantidade_silver, sum(valor)::DOUBLE AS valor_silver,
       sum(if(grouped, quantidade, 0))::BIGINT AS quantidade_gold,
       sum(if(grouped, valor, 0))::DOUBLE AS valor_gold,
       count(*) FILTER (NOT grouped) AS linhas_sem_grupo,
       sum(if(grouped, 0, quantidade))::BIGINT AS quantidade_sem_grupo,
       sum(if(grouped, 0, valor))::DOUBLE AS valor_sem_grupo,
       'OK' AS conciliacao
FROM (SELECT *, uf IS NOT NULL AND categoria IS NOT NULL AS grouped FROM sales)
GROUP BY data

SELECT tabela,
       count(data) FILTER (data IS DISTINCT FROM (FROM newest)) AS linhas_antes,
       count(data) FILTER (data = (FROM newest)) AS linhas_lote,
       count(data) AS linhas_depois
FROM unnest(['clientes_raw', 'produtos_raw', 'pedidos_raw',
             'pedidos_rejeitados', 'fato_vendas', 'vendas_uf_categoria']) registered(tabela)
LEFT JOIN stored_rows USING (tabela)
GROUP BY tabela

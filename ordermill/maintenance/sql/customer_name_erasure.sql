WITH departed AS (
    SELECT cliente_id FROM clientes
    GROUP BY cliente_id HAVING max(data) < (SELECT max(data) FROM clientes)
), named AS (
    SELECT 'clientes_raw' AS tabela, data, cliente_id, nome_cliente FROM clientes
    UNION ALL
    SELECT 'fato_vendas', data, cliente_id, nome_cliente FROM silver
)
SELECT tabela, data, count(*) AS linhas,
       count(nome_cliente) FILTER (d.cliente_id IS NULL) AS nomes_restantes,
       count(nome_cliente) FILTER (d.cliente_id IS NOT NULL) AS nomes_apagados,
       count(DISTINCT d.cliente_id) FILTER (nome_cliente IS NOT NULL) AS clientes_afetados
FROM named n LEFT JOIN departed d ON d.cliente_id = n.cliente_id
GROUP BY tabela, data

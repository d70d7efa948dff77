WITH listed AS (
    SELECT *, dense_rank() OVER (PARTITION BY coluna ORDER BY data) AS n
    FROM (SELECT 'cliente_id' AS coluna, cliente_id AS valor, data FROM clientes
          UNION SELECT 'product_id', product_id, data FROM produtos)
), gaps AS (
    SELECT coluna, valor, lag(data) OVER history AS visto_em, data AS voltou_em,
           (n - lag(n) OVER history - 1)::INT AS lotes_ausente
    FROM listed
    WHERE valor IS NOT NULL
    WINDOW history AS (PARTITION BY coluna, valor ORDER BY n)
    QUALIFY lotes_ausente > 0
)
SELECT gaps.*, count(*) FILTER (data > visto_em AND data < voltou_em) AS linhas_pedido
FROM gaps
LEFT JOIN (FROM pedidos UNPIVOT (valor FOR coluna IN (cliente_id, product_id)))
    USING (coluna, valor)
GROUP BY ALL

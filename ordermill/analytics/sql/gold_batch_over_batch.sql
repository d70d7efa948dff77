WITH steps AS (
    SELECT data, lag(data) OVER (ORDER BY data) AS lote_anterior
    FROM gold GROUP BY data QUALIFY lote_anterior IS NOT NULL
)
SELECT data, uf, categoria, lote_anterior,
       coalesce(a.valor_total_vendas, 0) AS receita,
       coalesce(b.valor_total_vendas, 0) AS receita_anterior,
       coalesce(a.qtd_pedidos, 0) AS pedidos, coalesce(b.qtd_pedidos, 0) AS pedidos_anterior,
       (receita::VARCHAR::DECIMAL(38, 2) - receita_anterior::VARCHAR::DECIMAL(38, 2))::DOUBLE
           AS diferenca,
       CASE WHEN receita_anterior > 0 THEN diferenca / receita_anterior END AS variacao
FROM (FROM gold JOIN steps USING (data)) a
FULL JOIN (FROM (SELECT * RENAME (data AS lote_anterior) FROM gold)
           JOIN steps USING (lote_anterior)) b
    USING (data, lote_anterior, uf, categoria)

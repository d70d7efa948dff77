WITH delivered AS (
    SELECT cliente_id, product_id, quantidade, ingest_date AS data, true AS reprocessado
    FROM pedidos_reenvio
    UNION ALL
    SELECT cliente_id, product_id, quantidade, data, false
    FROM pedidos WHERE data NOT IN (SELECT ingest_date FROM pedidos_reenvio)
), bought AS MATERIALIZED (
    FROM (SELECT *, row_number() OVER () AS line FROM delivered)
    JOIN clientes USING (data, cliente_id)
), sold AS (
    SELECT *, uf IS NOT NULL AND categoria IS NOT NULL AS grouped,
           CASE WHEN isfinite(preco) THEN round_even(quantidade * preco * 100, 0) / 100 END AS valor
    FROM bought JOIN produtos USING (data, product_id)
    WHERE quantidade > 0
), measured AS (
    SELECT data, count(*) AS validos, count(DISTINCT line) AS accepted,
           count(DISTINCT (uf, categoria)) FILTER (grouped) AS gold_rows,
           sum(valor::VARCHAR::DECIMAL(38, 2)) FILTER (grouped) AS revenue
    FROM sold GROUP BY data
)
SELECT data, reprocessado, total_raw, coalesce(validos, 0) AS total_validos,
       total_raw - coalesce(accepted, 0) AS total_rejeitados, coalesce(gold_rows, 0) AS linhas_gold,
       coalesce(revenue, 0)::DOUBLE AS valor_total_vendas
FROM (SELECT data, reprocessado, count(*) AS total_raw FROM delivered GROUP BY ALL)
LEFT JOIN measured USING (data)

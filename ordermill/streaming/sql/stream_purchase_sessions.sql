WITH starts AS (
    SELECT cliente_id, dia AS inicio
    FROM (SELECT DISTINCT cliente_id, dia FROM sales WHERE dia IS NOT NULL)
    QUALIFY coalesce(dia - lag(dia) OVER (PARTITION BY cliente_id ORDER BY dia) > 2, true)
)
SELECT s.cliente_id, inicio, max(dia) AS fim, count(*) AS linhas,
       count(DISTINCT pedido_id) AS qtd_pedidos, sum(valor)::DOUBLE AS receita
FROM (FROM sales WHERE dia IS NOT NULL) s
ASOF JOIN starts ON starts.cliente_id = s.cliente_id AND s.dia >= starts.inicio
GROUP BY s.cliente_id, inicio

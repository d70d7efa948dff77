WITH members AS (
    SELECT cliente_id, date_trunc('week', min(dia))::DATE AS coorte,
           count(*) OVER (PARTITION BY coorte) AS tamanho_coorte
    FROM sales WHERE dia IS NOT NULL GROUP BY cliente_id
)
SELECT coorte, ((dia - coorte) // 7)::INT AS semana, count(DISTINCT cliente_id) AS clientes,
       tamanho_coorte, clientes / tamanho_coorte AS retencao, sum(valor)::DOUBLE AS receita
FROM sales JOIN members USING (cliente_id)
WHERE dia IS NOT NULL
GROUP BY coorte, semana, tamanho_coorte

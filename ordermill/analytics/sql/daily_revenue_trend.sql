WITH days AS (
    SELECT categoria, dia, sum(valor) AS valor FROM sales GROUP BY categoria, dia
)
SELECT categoria, d.dia, d.valor::DOUBLE AS receita,
       (sum(e.valor) FILTER (e.dia > d.dia - 7))::DOUBLE AS receita_7d,
       (sum(e.valor) FILTER (e.dia >= date_trunc('month', d.dia)))::DOUBLE AS receita_mes
FROM days d JOIN days e USING (categoria)
WHERE e.dia <= d.dia
GROUP BY categoria, d.dia, d.valor

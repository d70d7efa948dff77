SELECT data AS ingest_date, faixa, count(*) AS linhas,
       count(*) / sum(count(*)) OVER (PARTITION BY data) AS fracao,
       avg(days) AS atraso_medio, max(days)::INT AS atraso_maximo
FROM (SELECT data, days_late AS days,
             CASE WHEN data_pedido IS NULL THEN 'ausente' WHEN days IS NULL THEN 'invalida'
                  WHEN days < 0 THEN 'futura' WHEN days <= 7 THEN '0-7'
                  WHEN days <= 14 THEN '8-14' WHEN days <= 28 THEN '15-28' ELSE '29+' END AS faixa
      FROM dated_lines)
GROUP BY data, faixa

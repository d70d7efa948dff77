SELECT inicio, count(*) AS linhas, count(motivo_rejeicao) AS rejeitadas,
       rejeitadas / linhas AS taxa, rejeitadas * 100 > linhas * 15 AS alerta
FROM (SELECT motivo_rejeicao, ordered_on - unnest([0, 1, 2]) AS inicio
      FROM dated_lines
      WHERE days_late BETWEEN 0 AND 28)
GROUP BY inicio

SELECT data, motivo,
       count(*) FILTER (list_contains(string_split(motivo_rejeicao, '; '), motivo)) AS linhas,
       count(*) FILTER (motivo_rejeicao = motivo) AS linhas_so_este,
       count(*) AS total_raw, linhas / total_raw AS taxa
FROM (SELECT *, unnest(['quantidade <= 0', 'quantidade invalida',
                        'product_id inexistente', 'cliente_id inexistente']) AS motivo
      FROM checked)
GROUP BY data, motivo

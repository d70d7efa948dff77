WITH ids AS (
    SELECT *, translate(regexp_replace(valor, '^ +| +$', '', 'g'),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS loose,
           count(*) AS linhas
    FROM (SELECT false AS listed, data, 'cliente_id' AS coluna, cliente_id AS valor
          FROM quarantine WHERE motivo_rejeicao LIKE '%cliente_id inexistente%'
          UNION ALL SELECT false, data, 'product_id', product_id
          FROM quarantine WHERE motivo_rejeicao LIKE '%product_id inexistente%'
          UNION ALL SELECT true, data, 'cliente_id', cliente_id FROM clientes
          UNION ALL SELECT true, data, 'product_id', product_id FROM produtos)
    GROUP BY ALL
)
SELECT data, coluna, sent.valor, count(*) AS candidatos,
       CASE WHEN candidatos = 1 THEN min(known.valor) END AS sugestao, sent.linhas
FROM ids sent JOIN ids known USING (data, coluna, loose)
WHERE NOT sent.listed AND known.listed AND loose <> ''
GROUP BY data, coluna, sent.valor, sent.linhas

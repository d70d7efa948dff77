-- The layers of the lake, which the other statements build on.
WITH pedidos AS (
    SELECT nullif(pedido_id, '') AS pedido_id, nullif(cliente_id, '') AS cliente_id,
           nullif(product_id, '') AS product_id, quantidade,
           nullif(data_pedido, '') AS data_pedido, ingest_date AS data
    FROM pedidos_raw
), clientes AS (
    SELECT nullif(cliente_id, '') AS cliente_id, nullif(nome_cliente, '') AS nome_cliente,
           nullif(uf, '') AS uf, ingest_date AS data
    FROM clientes_raw
), produtos AS (
    SELECT nullif(product_id, '') AS product_id, nullif(nome_produto, '') AS nome_produto,
           nullif(categoria, '') AS categoria, preco, ingest_date AS data
    FROM produtos_raw
), checked AS (
    SELECT o.* EXCLUDE (data),
           nullif(concat_ws('; ',
               CASE WHEN quantidade IS NULL THEN 'quantidade invalida'
                    WHEN quantidade <= 0 THEN 'quantidade <= 0' END,
               CASE WHEN p.data IS NULL THEN 'product_id inexistente' END,
               CASE WHEN c.data IS NULL THEN 'cliente_id inexistente' END), '') AS motivo_rejeicao,
           o.data
    FROM pedidos o
    LEFT JOIN (SELECT DISTINCT data, product_id FROM produtos) p
        ON p.data = o.data AND p.product_id = o.product_id
    LEFT JOIN (SELECT DISTINCT data, cliente_id FROM clientes) c
        ON c.data = o.data AND c.cliente_id = o.cliente_id
), quarantine AS (
    SELECT * FROM checked WHERE motivo_rejeicao IS NOT NULL
), with_customers AS MATERIALIZED (
    -- Materialized, or DuckDB may begin by joining customers to products on the date alone.
    SELECT * FROM pedidos JOIN clientes USING (data, cliente_id) WHERE quantidade > 0
), silver AS (
    SELECT pedido_id, data_pedido, cliente_id, nome_cliente, uf, product_id, nome_produto,
           categoria, quantidade::BIGINT AS quantidade, preco,
           CASE WHEN isfinite(preco) THEN round_even(quantidade * preco * 100, 0) / 100 END
               AS valor_total,
           data
    FROM with_customers JOIN produtos USING (data, product_id)
), dated_lines AS (
    -- A date is real and exactly spelled if its ten characters survive a round trip.
    SELECT *,
           CASE WHEN length(data_pedido) = 10
                 AND try_cast(data_pedido AS DATE)::VARCHAR = data_pedido
                THEN try_cast(data_pedido AS DATE) END AS ordered_on,
           CASE WHEN length(data) = 10 AND try_cast(data AS DATE)::VARCHAR = data
                THEN try_cast(data AS DATE) - ordered_on END AS days_late
    FROM checked
), sales AS (
    -- Silver with its line total as an exact number and its order date where that is usable.
    SELECT *, coalesce(valor_total::VARCHAR::DECIMAL(38, 2), 0) AS valor,
           CASE WHEN length(data_pedido) = 10
                 AND try_cast(data_pedido AS DATE)::VARCHAR = data_pedido
                 AND length(data) = 10 AND try_cast(data AS DATE)::VARCHAR = data
                 AND data_pedido <= data
                THEN try_cast(data_pedido AS DATE) END AS dia
    FROM silver
), gold AS (
    SELECT uf, categoria, sum(quantidade)::BIGINT AS quantidade_total,
           sum(valor)::DOUBLE AS valor_total_vendas, count(DISTINCT pedido_id) AS qtd_pedidos,
           round_even(valor_total_vendas / nullif(qtd_pedidos, 0) * 100, 0) / 100 AS ticket_medio,
           data
    FROM sales
    WHERE uf IS NOT NULL AND categoria IS NOT NULL
    GROUP BY data, uf, categoria
), batches AS (
    SELECT data,
           (SELECT count(*) FROM pedidos t WHERE t.data = b.data) AS total_raw,
           (SELECT count(*) FROM silver t WHERE t.data = b.data) AS total_validos,
           (SELECT count(*) FROM quarantine t WHERE t.data = b.data) AS total_rejeitados,
           (SELECT count(*) FROM gold t WHERE t.data = b.data) AS linhas_gold
    FROM (SELECT data FROM pedidos
          UNION SELECT data FROM clientes UNION SELECT data FROM produtos) b
), stored_rows AS (
    SELECT 'clientes_raw' AS tabela, data FROM clientes
    UNION ALL SELECT 'produtos_raw', data FROM produtos
    UNION ALL SELECT 'pedidos_raw', data FROM pedidos
    UNION ALL SELECT 'pedidos_rejeitados', data FROM quarantine
    UNION ALL SELECT 'fato_vendas', data FROM silver
    UNION ALL SELECT 'vendas_uf_categoria', data FROM gold
), prices AS (
    SELECT product_id, ingest_date, max(preco) AS preco
    FROM produtos_raw
    WHERE product_id IS NOT NULL AND isfinite(preco)
    GROUP BY ALL
), baskets AS (
    SELECT DISTINCT pedido_id, product_id FROM silver WHERE pedido_id IS NOT NULL
), newest AS (
    SELECT max(data) AS data FROM pedidos
), csv_fields AS (
    SELECT *, if(linha = 0, regexp_replace(texto, '^\x{FEFF}', ''), texto) || ',' AS closed,
           CASE WHEN regexp_full_match(closed, '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
               regexp_extract_all(closed, '("([^"]|"")*"|[^",]*),', 1),
               lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM registros_csv
), csv_bound AS (
    SELECT r.*, h.fields AS names,
           coalesce(list_bool_and(list_transform(
               wanted, lambda w: len(list_filter(h.fields, lambda n: n = w)) = 1)), false)
               AS cabecalho_ok,
           map(wanted, list_transform(
               wanted, lambda w: nullif(r.fields[list_position(h.fields, w)], ''))) AS field
    FROM csv_fields r
    JOIN (VALUES ('clientes', ['cliente_id', 'nome_cliente', 'uf']),
                 ('produtos', ['product_id', 'nome_produto', 'categoria', 'preco']),
                 ('pedidos',
                  ['pedido_id', 'cliente_id', 'product_id', 'quantidade', 'data_pedido']))
        entities(entidade, wanted) USING (entidade)
    LEFT JOIN csv_fields h ON h.arquivo_id = r.arquivo_id AND h.linha = 0
), csv_lines AS (
    SELECT *, coalesce(linha > 0 AND texto <> '', false) AS is_record,
           CASE WHEN NOT cabecalho_ok THEN 'cabecalho'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'formato'
                WHEN NOT regexp_full_match(field['preco'], '-?[0-9]+(\.[0-9]+)?')
                  OR NOT regexp_full_match(field['quantidade'], '-?[0-9]+(\.0+)?')
                  OR try_cast(field['quantidade'] AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
                THEN 'tipo' END AS erro
    FROM csv_bound
), csv_records AS (
    SELECT arquivo_id, linha, entidade, ingest_date, f['pedido_id'] AS pedido_id,
           f['cliente_id'] AS cliente_id, f['product_id'] AS product_id,
           f['quantidade']::DOUBLE::INT AS quantidade, f['data_pedido'] AS data_pedido,
           f['nome_cliente'] AS nome_cliente, f['uf'] AS uf, f['nome_produto'] AS nome_produto,
           f['categoria'] AS categoria, f['preco']::DOUBLE AS preco, erro
    FROM (SELECT *, CASE WHEN erro IS NULL THEN field END AS f FROM csv_lines WHERE is_record)
)

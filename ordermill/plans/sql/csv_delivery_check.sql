SELECT arquivo_id, entidade, ingest_date, cabecalho_ok,
       count(*) FILTER (is_record) AS registros,
       count(*) FILTER (linha > 0 AND NOT is_record) AS em_branco,
       count(*) FILTER (is_record AND erro IS NULL) AS lidos,
       count(*) FILTER (is_record AND erro = 'formato') AS erros_formato,
       count(*) FILTER (is_record AND erro = 'tipo') AS erros_tipo,
       min(linha) FILTER (is_record AND erro IS NOT NULL) AS primeira_linha_erro,
       cabecalho_ok AND lidos = registros AS aceito
FROM csv_lines
GROUP BY arquivo_id, entidade, ingest_date, cabecalho_ok

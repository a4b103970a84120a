SELECT id_cliente, nome_original, nome_cliente,
       regexp_matches(nome_original, '^(Sr\.|Sra\.|Srta\.|Dr\.|Dra\.)\s') AS titulo_removido
FROM s_clientes
WHERE nome_original IS NOT NULL AND nome_cliente <> nome_original

, nomes AS (
    SELECT id_cliente, estado, nome_cliente,
           trim(regexp_replace(regexp_replace(strip_accents(lower(nome_original)), '^\s*(sr\.|sra\.|srta\.|dr\.|dra\.)?', ''), '\s+', ' ', 'g')) AS forma
    FROM s_clientes
    WHERE id_cliente IS NOT NULL AND estado IS NOT NULL AND nome_original IS NOT NULL
)
SELECT a.id_cliente AS id_cliente_a, b.id_cliente AS id_cliente_b, a.estado,
       a.nome_cliente AS nome_a, b.nome_cliente AS nome_b, CAST(levenshtein(a.forma, b.forma) AS INTEGER) AS distancia
FROM nomes a
JOIN nomes b ON a.estado = b.estado AND a.id_cliente < b.id_cliente
WHERE a.forma <> '' AND b.forma <> '' AND levenshtein(a.forma, b.forma) <= 1

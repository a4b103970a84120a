SELECT 'produtos' AS tabela, CAST(count(*) AS BIGINT) AS linhas FROM produtos
UNION ALL SELECT 'clientes', count(*) FROM clientes
UNION ALL SELECT 'vendas', count(*) FROM vendas
UNION ALL SELECT 'preco_competidores', count(*) FROM preco_competidores

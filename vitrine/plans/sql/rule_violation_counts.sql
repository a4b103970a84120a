SELECT * FROM (
    SELECT 'produtos' AS tabela, 'id_produto_preenchido' AS regra, 'fail' AS nivel,
           CAST(count(*) FILTER (WHERE NOT (id_produto IS NOT NULL)) AS BIGINT) AS falsos, CAST(0 AS BIGINT) AS nulos FROM s_produtos
    UNION ALL SELECT 'produtos', 'preco_atual_positivo', 'fail', count(*) FILTER (WHERE NOT (preco_atual > 0)), count(*) FILTER (WHERE preco_atual IS NULL) FROM s_produtos
    UNION ALL SELECT 'clientes', 'id_cliente_preenchido', 'fail', count(*) FILTER (WHERE id_cliente IS NULL), 0 FROM s_clientes
    UNION ALL SELECT 'clientes', 'regiao_preenchida', 'fail', count(*) FILTER (WHERE regiao IS NULL), 0 FROM s_clientes
    UNION ALL SELECT 'vendas', 'id_venda_preenchido', 'fail', count(*) FILTER (WHERE id_venda IS NULL), 0 FROM s_vendas
    UNION ALL SELECT 'vendas', 'data_venda_preenchida', 'fail', count(*) FILTER (WHERE data_venda IS NULL), 0 FROM s_vendas
    UNION ALL SELECT 'vendas', 'id_cliente_preenchido', 'fail', count(*) FILTER (WHERE id_cliente IS NULL), 0 FROM s_vendas
    UNION ALL SELECT 'vendas', 'id_produto_preenchido', 'fail', count(*) FILTER (WHERE id_produto IS NULL), 0 FROM s_vendas
    UNION ALL SELECT 'vendas', 'quantidade_preenchida', 'fail', count(*) FILTER (WHERE quantidade IS NULL), 0 FROM s_vendas
    UNION ALL SELECT 'vendas', 'preco_unitario_preenchido', 'fail', count(*) FILTER (WHERE preco_unitario IS NULL), 0 FROM s_vendas
    UNION ALL SELECT 'vendas', 'quantidade_positiva', 'fail', count(*) FILTER (WHERE NOT (quantidade > 0)), count(*) FILTER (WHERE quantidade IS NULL) FROM s_vendas
    UNION ALL SELECT 'vendas', 'preco_unitario_positivo', 'fail', count(*) FILTER (WHERE NOT (preco_unitario > 0)), count(*) FILTER (WHERE preco_unitario IS NULL) FROM s_vendas
    UNION ALL SELECT 'vendas', 'canal_venda_valido', 'fail', count(*) FILTER (WHERE NOT (canal_venda IN ('ecommerce', 'loja_fisica'))), count(*) FILTER (WHERE canal_venda IS NULL) FROM s_vendas
    UNION ALL SELECT 'vendas', 'produto_cadastrado', 'warn', count(*) FILTER (WHERE NOT produto_cadastrado), count(*) FILTER (WHERE produto_cadastrado IS NULL) FROM s_vendas
    UNION ALL SELECT 'vendas', 'venda_depois_do_cadastro', 'warn', count(*) FILTER (WHERE venda_antes_do_cadastro), count(*) FILTER (WHERE venda_antes_do_cadastro IS NULL) FROM s_vendas
    UNION ALL SELECT 'preco_competidores', 'id_produto_preenchido', 'fail', count(*) FILTER (WHERE id_produto IS NULL), 0 FROM s_precos
    UNION ALL SELECT 'preco_competidores', 'preco_positivo', 'fail', count(*) FILTER (WHERE NOT (preco_concorrente > 0)), count(*) FILTER (WHERE preco_concorrente IS NULL) FROM s_precos
    UNION ALL SELECT 'preco_competidores', 'preco_plausivel', 'warn', count(*) FILTER (WHERE preco_suspeito), count(*) FILTER (WHERE preco_suspeito IS NULL) FROM s_precos
)

SELECT v.id_venda, v.id_produto, v.data_venda, p.data_criacao,
       CAST((epoch_us(p.data_criacao) - epoch_us(v.data_venda)) // 86400000000 AS INTEGER) AS dias_antes,
       v.receita
FROM s_vendas v JOIN s_produtos p ON v.id_produto = p.id_produto
WHERE v.venda_antes_do_cadastro

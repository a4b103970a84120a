SELECT id_produto, nome_concorrente, preco_concorrente, data_coleta FROM s_cotacoes WHERE ordem > 1

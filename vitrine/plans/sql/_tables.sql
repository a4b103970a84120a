-- Silver and gold tables in DuckDB, stated from their definitions. Money is
-- rounded half up through its shortest decimal text; means and ratios are
-- rounded half up in exact integer arithmetic on cents.
s_produtos AS (
    SELECT id_produto,
           trim(nome_produto, ' ') AS nome_produto,
           categoria,
           marca,
           preco AS preco_atual,
           data_criacao,
           CASE WHEN preco > 1000 THEN 'PREMIUM' WHEN preco > 500 THEN 'MEDIO' ELSE 'BASICO' END AS faixa_preco
    FROM (SELECT DISTINCT ON (id_produto) *,
                 CAST(CAST(preco_atual AS VARCHAR) AS DECIMAL(10, 2)) AS preco
          FROM produtos)
),
s_estados AS (
    SELECT * FROM (VALUES
        ('AC', 'Acre', 'Norte'), ('AM', 'Amazonas', 'Norte'), ('AP', 'Amapá', 'Norte'),
        ('PA', 'Pará', 'Norte'), ('RO', 'Rondônia', 'Norte'), ('RR', 'Roraima', 'Norte'),
        ('TO', 'Tocantins', 'Norte'), ('AL', 'Alagoas', 'Nordeste'), ('BA', 'Bahia', 'Nordeste'),
        ('CE', 'Ceará', 'Nordeste'), ('MA', 'Maranhão', 'Nordeste'), ('PB', 'Paraíba', 'Nordeste'),
        ('PE', 'Pernambuco', 'Nordeste'), ('PI', 'Piauí', 'Nordeste'),
        ('RN', 'Rio Grande do Norte', 'Nordeste'), ('SE', 'Sergipe', 'Nordeste'),
        ('DF', 'Distrito Federal', 'Centro-Oeste'), ('GO', 'Goiás', 'Centro-Oeste'),
        ('MS', 'Mato Grosso do Sul', 'Centro-Oeste'), ('MT', 'Mato Grosso', 'Centro-Oeste'),
        ('ES', 'Espírito Santo', 'Sudeste'), ('MG', 'Minas Gerais', 'Sudeste'),
        ('RJ', 'Rio de Janeiro', 'Sudeste'), ('SP', 'São Paulo', 'Sudeste'),
        ('PR', 'Paraná', 'Sul'), ('RS', 'Rio Grande do Sul', 'Sul'), ('SC', 'Santa Catarina', 'Sul')
    ) AS t(estado, nome_estado, regiao)
),
s_clientes AS (
    SELECT c.id_cliente,
           c.nome_cliente AS nome_original,
           CASE WHEN c.nome_cliente IS NULL THEN NULL ELSE array_to_string(
               list_transform(
                   string_split(lower(trim(regexp_replace(c.nome_cliente, '^(Sr\.|Sra\.|Srta\.|Dr\.|Dra\.)\s+', ''), ' ')), ' '),
                   lambda w: concat(upper(w[1]), w[2:])),
               ' ') END AS nome_cliente,
           upper(c.estado) AS estado,
           e.nome_estado,
           e.regiao,
           c.pais,
           c.data_cadastro
    FROM (SELECT DISTINCT ON (id_cliente) * FROM clientes) c
    LEFT JOIN s_estados e ON upper(c.estado) = e.estado
),
s_vendas AS (
    SELECT v.id_venda,
           v.data_venda,
           CAST(v.data_venda AS DATE) AS data,
           CAST(hour(v.data_venda) AS INTEGER) AS hora,
           CAST(dayofweek(v.data_venda) + 1 AS INTEGER) AS dia_semana_num,
           ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dayofweek(v.data_venda) + 1] AS dia_semana,
           v.id_cliente,
           v.id_produto,
           v.canal_venda,
           v.quantidade,
           v.preco AS preco_unitario,
           CAST(v.quantidade * v.preco AS DECIMAL(10, 2)) AS receita,
           p.data_criacao IS NOT NULL AS produto_cadastrado,
           coalesce(v.data_venda < p.data_criacao, false) AS venda_antes_do_cadastro
    FROM (SELECT DISTINCT ON (id_venda) *,
                 CAST(CAST(preco_unitario AS VARCHAR) AS DECIMAL(10, 2)) AS preco
          FROM vendas) v
    LEFT JOIN s_produtos p ON v.id_produto = p.id_produto
),
s_cotacoes AS (
    SELECT *,
           CAST(CAST(preco_concorrente AS VARCHAR) AS DECIMAL(10, 2)) AS preco,
           strptime(data_coleta, '%Y-%m-%d %H:%M:%S') AS coleta,
           row_number() OVER (
               PARTITION BY id_produto, nome_concorrente
               ORDER BY strptime(data_coleta, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST,
                        preco_concorrente DESC NULLS LAST
           ) AS ordem
    FROM preco_competidores
),
s_precos AS (
    SELECT q.id_produto,
           q.nome_concorrente,
           q.preco AS preco_concorrente,
           q.coleta AS data_coleta,
           q.preco < p.preco_atual * 0.60 AS preco_suspeito
    FROM s_cotacoes q
    LEFT JOIN s_produtos p ON q.id_produto = p.id_produto
    WHERE q.ordem = 1
),
g_temporais AS (
    SELECT data,
           any_value(dia_semana) AS dia_semana,
           any_value(dia_semana_num) AS dia_semana_num,
           hora,
           canal_venda,
           CAST(count(*) AS BIGINT) AS total_vendas,
           CAST(sum(quantidade) AS BIGINT) AS itens_vendidos,
           CAST(sum(receita) AS DECIMAL(20, 2)) AS receita,
           CAST(count(DISTINCT id_cliente) AS BIGINT) AS clientes_unicos
    FROM s_vendas
    GROUP BY data, hora, canal_venda
),
g_totais_produto AS (
    SELECT id_produto,
           CAST(count(*) AS BIGINT) AS total_vendas,
           CAST(sum(quantidade) AS BIGINT) AS itens_vendidos,
           CAST(sum(receita) AS DECIMAL(20, 2)) AS receita,
           CAST(sum(receita * 100) AS HUGEINT) AS centavos
    FROM s_vendas
    GROUP BY id_produto
),
g_produtos AS (
    SELECT t.id_produto,
           coalesce(p.nome_produto, 'Produto não cadastrado') AS nome_produto,
           coalesce(p.categoria, 'Não cadastrado') AS categoria,
           coalesce(p.marca, 'Não cadastrado') AS marca,
           t.total_vendas,
           t.itens_vendidos,
           t.receita,
           CAST(((2 * t.centavos + t.total_vendas) // (2 * t.total_vendas)) * 0.01 AS DECIMAL(10, 2)) AS ticket_medio,
           CAST(row_number() OVER (ORDER BY t.receita DESC, t.id_produto ASC NULLS FIRST) AS INTEGER) AS ranking_receita,
           CAST(row_number() OVER (
               PARTITION BY coalesce(p.categoria, 'Não cadastrado')
               ORDER BY t.receita DESC, t.id_produto ASC NULLS FIRST) AS INTEGER) AS ranking_na_categoria
    FROM g_totais_produto t
    LEFT JOIN s_produtos p ON t.id_produto = p.id_produto
),
g_totais_cliente AS (
    SELECT id_cliente,
           count(*) AS n,
           sum(receita) AS receita,
           CAST(sum(receita * 100) AS HUGEINT) AS centavos,
           min(data_venda) AS primeira,
           max(data_venda) AS ultima
    FROM s_vendas
    GROUP BY id_cliente
),
g_segmentos AS (
    SELECT c.id_cliente,
           c.nome_cliente,
           c.estado,
           c.nome_estado,
           c.regiao,
           CAST(coalesce(t.n, 0) AS BIGINT) AS total_compras,
           CAST(coalesce(t.receita, 0) AS DECIMAL(20, 2)) AS receita,
           CAST(CASE WHEN t.n IS NULL THEN 0 ELSE ((2 * coalesce(t.centavos, 0) + t.n) // (2 * t.n)) * 0.01 END AS DECIMAL(10, 2)) AS ticket_medio,
           CASE WHEN coalesce(t.receita, 0) >= 22000 THEN 'VIP'
                WHEN coalesce(t.receita, 0) >= 17000 THEN 'TOP_TIER'
                ELSE 'REGULAR' END AS segmento_cliente,
           CAST(row_number() OVER (ORDER BY coalesce(t.receita, 0) DESC, c.id_cliente ASC NULLS FIRST) AS INTEGER) AS ranking_receita,
           t.primeira AS primeira_compra,
           t.ultima AS ultima_compra
    FROM s_clientes c
    LEFT JOIN g_totais_cliente t ON c.id_cliente = t.id_cliente
),
g_detalhe AS (
    SELECT v.id_venda,
           v.data_venda,
           v.data,
           v.dia_semana,
           v.hora,
           v.canal_venda,
           v.id_produto,
           coalesce(p.nome_produto, 'Produto não cadastrado') AS nome_produto,
           v.id_cliente,
           s.nome_cliente,
           s.estado,
           s.regiao,
           s.segmento_cliente,
           v.quantidade,
           v.preco_unitario,
           v.receita,
           v.produto_cadastrado
    FROM s_vendas v
    LEFT JOIN s_produtos p ON v.id_produto = p.id_produto
    LEFT JOIN g_segmentos s ON v.id_cliente = s.id_cliente
),
g_estatisticas_cotacao AS (
    SELECT id_produto,
           CAST(((2 * CAST(sum(preco_concorrente * 100) AS HUGEINT) + count(preco_concorrente))
                 // (2 * count(preco_concorrente))) * 0.01 AS DECIMAL(10, 2)) AS media,
           min(preco_concorrente) AS minimo,
           max(preco_concorrente) AS maximo,
           coalesce(bool_or(preco_suspeito), false) AS suspeito
    FROM s_precos
    GROUP BY id_produto
),
g_precos AS (
    SELECT p.id_produto,
           p.nome_produto,
           p.categoria,
           p.preco_atual AS nosso_preco,
           q.media AS preco_medio_concorrentes,
           q.minimo AS preco_minimo_concorrentes,
           q.maximo AS preco_maximo_concorrentes,
           CAST(sign(CAST(p.preco_atual * 100 AS HUGEINT) - CAST(q.media * 100 AS HUGEINT))
                * ((2 * abs(10000 * (CAST(p.preco_atual * 100 AS HUGEINT) - CAST(q.media * 100 AS HUGEINT)))
                    + CAST(q.media * 100 AS HUGEINT)) // (2 * CAST(q.media * 100 AS HUGEINT)))
                * 0.01 AS DECIMAL(10, 2)) AS diferenca_pct_vs_media,
           CAST(sign(CAST(p.preco_atual * 100 AS HUGEINT) - CAST(q.minimo * 100 AS HUGEINT))
                * ((2 * abs(10000 * (CAST(p.preco_atual * 100 AS HUGEINT) - CAST(q.minimo * 100 AS HUGEINT)))
                    + CAST(q.minimo * 100 AS HUGEINT)) // (2 * CAST(q.minimo * 100 AS HUGEINT)))
                * 0.01 AS DECIMAL(10, 2)) AS diferenca_pct_vs_minimo,
           CASE WHEN p.preco_atual > q.maximo THEN 'MAIS_CARO_QUE_TODOS'
                WHEN p.preco_atual < q.minimo THEN 'MAIS_BARATO_QUE_TODOS'
                WHEN p.preco_atual > q.media THEN 'ACIMA_DA_MEDIA'
                WHEN p.preco_atual < q.media THEN 'ABAIXO_DA_MEDIA'
                ELSE 'NA_MEDIA' END AS classificacao_preco,
           q.suspeito AS possui_preco_suspeito,
           CAST(coalesce(t.receita, 0) AS DECIMAL(20, 2)) AS receita,
           CAST(coalesce(t.itens_vendidos, 0) AS BIGINT) AS itens_vendidos
    FROM s_produtos p
    JOIN g_estatisticas_cotacao q ON p.id_produto = q.id_produto
    LEFT JOIN g_totais_produto t ON p.id_produto = t.id_produto
),
dias AS (
    SELECT CAST(c.dia AS DATE) AS data, CAST(coalesce(sum(v.receita), 0) AS DECIMAL(20, 2)) AS receita
    FROM (SELECT unnest(generate_series(min(data), max(data), INTERVAL 1 DAY)) AS dia FROM s_vendas) c
    LEFT JOIN s_vendas v ON v.data = CAST(c.dia AS DATE)
    GROUP BY 1
)

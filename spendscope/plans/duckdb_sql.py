"""The same results written as DuckDB SQL over the source tables, for cross-checks.

Each ``*_SQL`` constant is one statement over views named after the source
tables (``catalogo_material``, ``contratacao_item``, ``contratacao``,
``fornecedor``).  The statements share one chain of common table
expressions, written to state each rule plainly rather than to scale, so a
Spark result and its statement are two independent derivations of the same
rows.  Tie-breaks follow the Spark operators: the stated order, then every
other column, greatest first, NULLs lowest.
"""

from __future__ import annotations

# Unicode White_Space characters, as a RE2 character class.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _unit(x: str) -> str:
    u = (f"regexp_replace(regexp_replace(upper({_trim(x)}), ',0+([^0-9A-Za-z_]|$)', '\\1', 'g'),"
         f" '[\\t\\n\\x0B\\f\\r ]+', ' ', 'g')")
    return f"(CASE WHEN {u} IN ('UN', 'UNIDADE 0', 'UNIDADE 1') THEN 'UNIDADE' ELSE {u} END)"


def _desc(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


_CATALOG_COLS = ("codigo_item, codigo_grupo, nome_grupo, codigo_classe, nome_classe, codigo_pdm, "
                 "nome_pdm, descricao_item, indicador_item_ativo, data_extracao")
_LINE_COLS = ("ano, id_compra, id_compra_item, cnpj_orgao, codigo_unidade, numero_item_compra, "
              "nome_tipo_item, codigo_item_catalogo, descricao_resumida, descricao_detalhada, "
              "unidade_medida, situacao_item, criterio_julgamento, quantidade, "
              "valor_unitario_estimado, valor_total, quantidade_resultado, "
              "valor_unitario_resultado, valor_total_resultado, id_fornecedor, nome_fornecedor, "
              "indicador_tem_resultado, data_resultado, data_inclusao_pncp")
# Columns that the clean layer does not use come last in the order of versions.
_UNUSED_COLS = "quantidade, codigo_unidade, numero_item_compra, descricao_detalhada, criterio_julgamento, valor_total"
_LINE_REST = ", ".join([c for c in _LINE_COLS.split(", ") if c not in ("id_compra_item", *_UNUSED_COLS.split(", "))] + [_UNUSED_COLS])
_HEADER_COLS = ("id_compra, ano, sigla_uf, nome_municipio, cnpj_orgao, nome_orgao, esfera, poder, "
                "codigo_unidade, nome_unidade, modalidade, modo_disputa, situacao_compra, "
                "indicador_srp, indicador_contratacao_excluida, data_publicacao_pncp")
_HEADER_REST = ", ".join(c for c in _HEADER_COLS.split(", ") if c != "id_compra")
_REGISTRY_COLS = ("cnpj, cpf, nome_razao_social, sigla_uf, nome_municipio, porte_empresa, "
                  "natureza_juridica, nome_cnae, data_extracao")
_CATALOG_REST = ", ".join(c for c in _CATALOG_COLS.split(", ") if c != "codigo_item")

_W1 = "[5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]"
_W2 = "[6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]"


def _digit(weights: str, n: int) -> str:
    s = (f"list_sum([TRY_CAST(substr(id_fornecedor, i, 1) AS INTEGER) * {weights}[i] "
         f"FOR i IN range(1, {n + 1})])")
    return f"(CASE WHEN {s} % 11 < 2 THEN 0 ELSE 11 - {s} % 11 END)"


def _most_frequent(source: str, key: str, value: str) -> str:
    return f"""(SELECT {key}, {value} FROM (
        SELECT {key}, {value}, row_number() OVER (
            PARTITION BY {key} ORDER BY n DESC, {value} ASC NULLS LAST) AS rn
        FROM (SELECT {key}, {value}, count(*) AS n FROM {source} GROUP BY {key}, {value}))
      WHERE rn = 1)"""


_CHAIN = f"""
cat_slice AS (
  SELECT {_CATALOG_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY codigo_item ORDER BY data_extracao DESC NULLS LAST,
        descricao_item DESC NULLS LAST, {_desc(_CATALOG_REST)}) AS rn
    FROM catalogo_material WHERE codigo_grupo IN ('70', '75', '79'))
  WHERE rn = 1),
item_slice AS (
  SELECT {_LINE_COLS} FROM contratacao_item
  WHERE ano IN (2024, 2025) AND codigo_item_catalogo IN (SELECT codigo_item FROM cat_slice)),
header_slice AS (
  SELECT {_HEADER_COLS} FROM contratacao
  WHERE id_compra IN (SELECT id_compra FROM item_slice)),
registry_slice AS (
  SELECT {_REGISTRY_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(cnpj, cpf) ORDER BY
        data_extracao DESC NULLS LAST, nome_razao_social DESC NULLS LAST,
        {_desc(_REGISTRY_COLS)}) AS rn
    FROM fornecedor
    WHERE coalesce(cnpj, cpf) IN (SELECT id_fornecedor FROM item_slice
                                  WHERE id_fornecedor IS NOT NULL))
  WHERE rn = 1),
docs AS (
  SELECT id_fornecedor,
    CASE WHEN regexp_full_match(id_fornecedor, '[0-9]{{14}}') THEN 'CNPJ'
         WHEN regexp_full_match(id_fornecedor, '[0-9]{{11}}') THEN 'CPF' ELSE 'OUTRO' END
      AS tipo_documento,
    CASE WHEN regexp_full_match(id_fornecedor, '[0-9]{{11}}')
         THEN 'PF-' || substr(sha256(id_fornecedor), 1, 12) ELSE id_fornecedor END
      AS documento_publico,
    CASE WHEN regexp_full_match(id_fornecedor, '[0-9]{{14}}') THEN
      TRY_CAST(substr(id_fornecedor, 13, 1) AS INTEGER) = {_digit(_W1, 12)}
      AND TRY_CAST(substr(id_fornecedor, 14, 1) AS INTEGER) = {_digit(_W2, 13)} END
      AS cnpj_valido
  FROM (SELECT DISTINCT id_fornecedor FROM item_slice WHERE id_fornecedor IS NOT NULL)),
latest_line AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_compra_item ORDER BY
        data_inclusao_pncp DESC NULLS LAST, valor_total_resultado DESC NULLS LAST,
        valor_unitario_resultado DESC NULLS LAST, {_desc(_LINE_REST)}) AS rn
    FROM item_slice)
  WHERE rn = 1),
stg_item AS (
  SELECT id_compra_item, id_compra, ano AS ano_compra, cnpj_orgao,
    codigo_item_catalogo AS codigo_item, nome_tipo_item, situacao_item, id_fornecedor,
    unidade_medida AS unidade_medida_original, quantidade_resultado AS quantidade,
    valor_unitario_resultado AS valor_unitario, valor_total_resultado AS valor_total,
    valor_unitario_estimado, {_trim('descricao_resumida')} AS descricao_resumida,
    {_trim('nome_fornecedor')} AS nome_fornecedor,
    coalesce(indicador_tem_resultado, false) AS tem_resultado,
    CAST(data_resultado AS DATE) AS data_resultado,
    {_unit('unidade_medida')} AS unidade_medida,
    CASE WHEN nome_tipo_item <> 'Material' THEN 'nao_e_material'
         WHEN situacao_item <> 'Homologado' OR NOT coalesce(indicador_tem_resultado, false)
           THEN 'sem_resultado_homologado'
         WHEN id_fornecedor IS NULL THEN 'sem_fornecedor'
         WHEN valor_unitario_resultado IS NULL OR valor_unitario_resultado <= 0
           OR quantidade_resultado IS NULL OR quantidade_resultado <= 0
           THEN 'preco_ou_quantidade_invalidos'
         WHEN data_resultado IS NULL THEN 'sem_data_de_resultado'
         WHEN coalesce({_trim('unidade_medida')}, '') = '' THEN 'sem_unidade_de_medida'
    END AS motivo_exclusao
  FROM latest_line),
v0 AS (SELECT * EXCLUDE (motivo_exclusao) FROM stg_item WHERE motivo_exclusao IS NULL),
p1 AS (
  SELECT codigo_item, unidade_medida, count(valor_unitario) AS n,
    quantile_cont(valor_unitario, 0.5) AS m
  FROM v0 GROUP BY codigo_item, unidade_medida),
v1 AS (
  SELECT v0.*, coalesce(p1.n >= 10 AND (v0.valor_unitario > 10.0 * p1.m
                                       OR v0.valor_unitario < p1.m / 10.0), false)
    AS preco_suspeito
  FROM v0 LEFT JOIN p1 ON v0.codigo_item = p1.codigo_item
                      AND v0.unidade_medida = p1.unidade_medida),
p2 AS (
  SELECT codigo_item, unidade_medida, count(*) AS compras_comparaveis,
    quantile_cont(valor_unitario, 0.25) AS preco_p25,
    quantile_cont(valor_unitario, 0.5) AS preco_mediano,
    quantile_cont(valor_unitario, 0.75) AS preco_p75
  FROM v1 WHERE NOT preco_suspeito GROUP BY codigo_item, unidade_medida),
valid AS (
  SELECT v1.*, coalesce(p2.compras_comparaveis, 0) AS compras_comparaveis,
    p2.preco_p25, p2.preco_mediano, p2.preco_p75,
    coalesce(p2.preco_p75 / nullif(p2.preco_p25, 0) <= 2.0, false) AS preco_homogeneo
  FROM v1 LEFT JOIN p2 ON v1.codigo_item = p2.codigo_item
                      AND v1.unidade_medida = p2.unidade_medida),
stg_tender AS (
  SELECT id_compra, cnpj_orgao, sigla_uf, modalidade, {_trim('nome_orgao')} AS nome_orgao,
    esfera, poder
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id_compra ORDER BY
        data_publicacao_pncp DESC NULLS LAST, nome_orgao DESC NULLS LAST,
        {_desc(_HEADER_REST)}) AS rn
    FROM header_slice)
  WHERE rn = 1),
dim_item AS (
  SELECT row_number() OVER (ORDER BY codigo_item) AS sk_item, codigo_item, descricao_item,
    nome_pdm AS nome_padrao, codigo_classe, nome_classe, codigo_grupo,
    CASE codigo_grupo WHEN '70' THEN 'Informática' WHEN '75' THEN 'Escritório'
                      WHEN '79' THEN 'Limpeza' END AS categoria
  FROM cat_slice),
typed_name AS {_most_frequent('valid', 'id_fornecedor', 'nome_fornecedor')},
supplier AS (
  SELECT d.documento_publico AS documento, d.tipo_documento,
    CASE WHEN d.tipo_documento = 'CPF' THEN 'Pessoa física'
         ELSE coalesce(r.nome_razao_social, t.nome_fornecedor) END AS nome,
    coalesce(r.sigla_uf, 'Não informado') AS sigla_uf,
    coalesce(r.porte_empresa, 'Não informado') AS porte,
    r.rid IS NOT NULL AS tem_cadastro
  FROM typed_name t JOIN docs d ON t.id_fornecedor = d.id_fornecedor
  LEFT JOIN (SELECT coalesce(cnpj, cpf) AS rid, * FROM registry_slice) r
    ON t.id_fornecedor = r.rid),
dim_supplier AS (
  SELECT row_number() OVER (ORDER BY documento) AS sk_fornecedor, documento, tipo_documento,
    nome, sigla_uf, porte, tem_cadastro
  FROM supplier),
agency_attrs AS (
  SELECT a.cnpj_orgao, a.nome_orgao, b.esfera, c.poder
  FROM {_most_frequent('stg_tender', 'cnpj_orgao', 'nome_orgao')} a
  JOIN {_most_frequent('stg_tender', 'cnpj_orgao', 'esfera')} b ON a.cnpj_orgao = b.cnpj_orgao
  JOIN {_most_frequent('stg_tender', 'cnpj_orgao', 'poder')} c ON a.cnpj_orgao = c.cnpj_orgao),
dim_agency AS (
  SELECT row_number() OVER (ORDER BY b.cnpj_orgao) AS sk_orgao, b.cnpj_orgao,
    CASE WHEN h.cnpj_orgao IS NULL THEN 'Não informado' ELSE h.nome_orgao END AS nome_orgao,
    CASE WHEN h.cnpj_orgao IS NULL THEN 'Não informado' ELSE h.esfera END AS esfera,
    CASE WHEN h.cnpj_orgao IS NULL THEN 'Não informado' ELSE h.poder END AS poder
  FROM (SELECT DISTINCT cnpj_orgao FROM valid) b
  LEFT JOIN agency_attrs h ON b.cnpj_orgao = h.cnpj_orgao),
dim_time AS (
  SELECT CAST(d AS DATE) AS data, CAST(year(d) AS BIGINT) AS ano,
    CAST(quarter(d) AS BIGINT) AS trimestre, CAST(month(d) AS BIGINT) AS mes,
    strftime(d, '%Y-%m') AS ano_mes, CAST(date_trunc('month', d) AS DATE) AS inicio_do_mes
  FROM (SELECT unnest(generate_series(CAST(min(data_resultado) AS TIMESTAMP),
                                      CAST(max(data_resultado) AS TIMESTAMP),
                                      INTERVAL 1 DAY)) AS d FROM valid)),
fact AS (
  SELECT v.id_compra_item, v.id_compra, i.sk_item, s.sk_fornecedor, o.sk_orgao,
    v.data_resultado AS data, coalesce(t.sigla_uf, 'Não informado') AS sigla_uf,
    coalesce(t.modalidade, 'Não informado') AS modalidade, v.unidade_medida, v.quantidade,
    v.valor_unitario, v.valor_total, v.preco_suspeito, v.compras_comparaveis, v.preco_p25,
    v.preco_mediano, v.preco_p75, v.preco_homogeneo,
    (v.compras_comparaveis >= 10 AND NOT v.preco_suspeito) AS comparavel
  FROM valid v
  JOIN dim_item i ON v.codigo_item = i.codigo_item
  JOIN docs d ON v.id_fornecedor = d.id_fornecedor
  JOIN dim_supplier s ON s.documento = d.documento_publico
  JOIN dim_agency o ON o.cnpj_orgao = v.cnpj_orgao
  LEFT JOIN stg_tender t ON t.id_compra = v.id_compra),
fact_cat AS (SELECT f.*, i.categoria FROM fact f JOIN dim_item i ON f.sk_item = i.sk_item),
supplier_agg AS (
  SELECT categoria, sk_fornecedor, CAST(sum(CAST(valor_total AS DECIMAL(38, 12))) AS DOUBLE) AS gasto,
    count(*) AS itens_comprados,
    count(DISTINCT sk_orgao) AS orgaos_atendidos
  FROM fact_cat GROUP BY categoria, sk_fornecedor),
supplier_spend AS (
  SELECT categoria, sk_fornecedor, gasto, itens_comprados, orgaos_atendidos,
    CAST(rank() OVER (PARTITION BY categoria ORDER BY gasto DESC) AS INTEGER) AS posicao,
    gasto / sum(gasto) OVER (PARTITION BY categoria) AS participacao,
    sum(gasto) OVER (PARTITION BY categoria ORDER BY gasto DESC, sk_fornecedor ASC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      / sum(gasto) OVER (PARTITION BY categoria) AS participacao_acumulada
  FROM supplier_agg),
mart_supplier AS (
  SELECT *, CASE WHEN participacao_acumulada - participacao < 0.80 THEN 'A'
                 WHEN participacao_acumulada - participacao < 0.95 THEN 'B' ELSE 'C' END
    AS classe_abc
  FROM supplier_spend),
savings_agg AS (
  SELECT sk_item, unidade_medida, bool_or(preco_homogeneo) AS preco_homogeneo,
    count(*) AS compras, CAST(sum(CAST(valor_total AS DECIMAL(38, 12))) AS DOUBLE) AS gasto,
    count(*) FILTER (WHERE valor_unitario > preco_p75) AS compras_acima_p75,
    CAST(sum(CAST(greatest(valor_unitario - preco_mediano, 0.0) * quantidade AS DECIMAL(38, 12)))
      AS DOUBLE) AS economia_teto,
    CAST(sum(CAST(greatest(valor_unitario - preco_p75, 0.0) * quantidade AS DECIMAL(38, 12)))
      AS DOUBLE) AS economia_conservadora
  FROM fact WHERE comparavel GROUP BY sk_item, unidade_medida),
mart_savings AS (
  SELECT i.categoria, i.nome_classe, i.nome_padrao, i.descricao_item, s.sk_item,
    s.unidade_medida, s.preco_homogeneo, s.compras, s.gasto, s.compras_acima_p75,
    s.economia_teto, s.economia_conservadora,
    s.economia_conservadora / nullif(s.gasto, 0) AS economia_conservadora_pct,
    CAST(rank() OVER (ORDER BY s.economia_conservadora DESC) AS INTEGER) AS posicao_geral,
    CAST(rank() OVER (PARTITION BY i.categoria ORDER BY s.economia_conservadora DESC)
         AS INTEGER) AS posicao_na_categoria
  FROM savings_agg s JOIN dim_item i ON s.sk_item = i.sk_item)
"""

CATALOG_SLICE_SQL = f"WITH {_CHAIN} SELECT * FROM cat_slice"
ITEM_SLICE_SQL = f"WITH {_CHAIN} SELECT * FROM item_slice"
TENDER_HEADER_SLICE_SQL = f"WITH {_CHAIN} SELECT * FROM header_slice"
SUPPLIER_REGISTRY_SLICE_SQL = f"WITH {_CHAIN} SELECT * FROM registry_slice"
SUPPLIER_DOCUMENTS_SQL = f"WITH {_CHAIN} SELECT * FROM docs"
NORMALIZE_UNITS_SQL = f"""WITH {_CHAIN}
SELECT unidade_medida AS unidade_medida_original, {_unit('unidade_medida')} AS unidade_medida,
  count(*) AS linhas
FROM item_slice WHERE unidade_medida IS NOT NULL GROUP BY unidade_medida"""
CLEAN_ITEMS_SQL = f"WITH {_CHAIN} SELECT * FROM stg_item"
VALID_ITEMS_PRICE_REFERENCE_SQL = f"WITH {_CHAIN} SELECT * FROM valid"
CLEAN_TENDERS_SQL = f"WITH {_CHAIN} SELECT * FROM stg_tender"
DIM_ITEM_SQL = f"WITH {_CHAIN} SELECT * FROM dim_item"
DIM_SUPPLIER_SQL = f"WITH {_CHAIN} SELECT * FROM dim_supplier"
DIM_AGENCY_SQL = f"WITH {_CHAIN} SELECT * FROM dim_agency"
DIM_TIME_SQL = f"WITH {_CHAIN} SELECT * FROM dim_time"
FACT_ITEM_PURCHASE_SQL = f"WITH {_CHAIN} SELECT * FROM fact"
MART_SUPPLIER_SPEND_SQL = f"WITH {_CHAIN} SELECT * FROM mart_supplier"
MART_ITEM_PRICE_SQL = f"""WITH {_CHAIN}
SELECT sk_item, unidade_medida, count(*) AS compras, count(DISTINCT sk_orgao) AS orgaos,
  count(DISTINCT sk_fornecedor) AS fornecedores, sum(valor_total) AS gasto,
  sum(quantidade) AS quantidade, min(valor_unitario) AS preco_minimo,
  max(preco_p25) AS preco_p25, max(preco_mediano) AS preco_mediano,
  max(preco_p75) AS preco_p75, max(valor_unitario) AS preco_maximo,
  max(preco_p75) / nullif(max(preco_p25), 0) AS dispersao_p75_p25
FROM fact WHERE comparavel GROUP BY sk_item, unidade_medida"""
MART_ITEM_SAVINGS_SQL = f"WITH {_CHAIN} SELECT * FROM mart_savings"
MART_CATEGORY_SUMMARY_SQL = f"""WITH {_CHAIN},
spend AS (
  SELECT categoria, count(*) AS itens_comprados, count(DISTINCT sk_orgao) AS orgaos,
    count(DISTINCT sk_fornecedor) AS fornecedores, sum(valor_total) AS gasto_total,
    coalesce(sum(valor_total) FILTER (WHERE comparavel), 0.0) AS gasto_comparavel,
    count(*) FILTER (WHERE preco_suspeito) AS itens_preco_suspeito,
    coalesce(sum(valor_total) FILTER (WHERE preco_suspeito), 0.0) AS gasto_preco_suspeito
  FROM fact_cat GROUP BY categoria),
conc AS (
  SELECT categoria, sum(pow(participacao * 100, 2)) AS hhi,
    coalesce(sum(participacao) FILTER (WHERE posicao <= 10), 0.0) AS participacao_top_10,
    count(*) FILTER (WHERE classe_abc = 'A') AS fornecedores_classe_a
  FROM mart_supplier GROUP BY categoria),
sav AS (
  SELECT categoria, sum(economia_teto) AS economia_teto,
    sum(economia_conservadora) AS economia_conservadora,
    coalesce(sum(gasto) FILTER (WHERE preco_homogeneo), 0.0) AS gasto_homogeneo,
    coalesce(sum(economia_conservadora) FILTER (WHERE preco_homogeneo), 0.0)
      AS economia_homogenea
  FROM mart_savings GROUP BY categoria)
SELECT s.categoria, itens_comprados, orgaos, fornecedores, gasto_total, gasto_comparavel,
  itens_preco_suspeito, gasto_preco_suspeito, hhi, participacao_top_10, fornecedores_classe_a,
  economia_teto, economia_conservadora, gasto_homogeneo, economia_homogenea,
  economia_conservadora / nullif(gasto_comparavel, 0) AS economia_conservadora_pct
FROM spend s JOIN conc c ON s.categoria = c.categoria JOIN sav v ON s.categoria = v.categoria"""
QUALITY_FUNNEL_SQL = f"""WITH {_CHAIN}
SELECT 1 AS ordem, 'Linhas do recorte na origem' AS etapa, count(*) AS linhas,
  sum(valor_total_resultado) AS valor FROM item_slice
UNION ALL
SELECT 2, 'Removidas: item repetido na origem',
  (SELECT count(*) FROM item_slice) - (SELECT count(*) FROM stg_item), CAST(NULL AS DOUBLE)
UNION ALL
SELECT 3, 'Fora da análise: ' || motivo_exclusao, count(*), sum(valor_total)
FROM stg_item WHERE motivo_exclusao IS NOT NULL GROUP BY motivo_exclusao
UNION ALL
SELECT 4, 'Válidas (entram na fato)', count(*), sum(valor_total) FROM valid
UNION ALL
SELECT 5, 'Válidas com preço suspeito (fora da comparação de preços)', count(*),
  coalesce(sum(valor_total), 0.0) FROM valid WHERE preco_suspeito
UNION ALL
SELECT 6, 'Válidas em grupo com menos de 10 compras (fora da comparação de preços)', count(*),
  coalesce(sum(valor_total), 0.0) FROM valid WHERE NOT preco_suspeito AND compras_comparaveis < 10
UNION ALL
SELECT 7, 'Comparáveis (base das perguntas 2 e 3)', count(*), coalesce(sum(valor_total), 0.0)
FROM valid WHERE NOT preco_suspeito AND compras_comparaveis >= 10"""
ABC_CLASS_COUNTS_SQL = f"""WITH {_CHAIN}
SELECT categoria, classe_abc, count(*) AS fornecedores, sum(gasto) AS gasto,
  sum(participacao) AS participacao
FROM mart_supplier GROUP BY categoria, classe_abc"""
ACT_FIRST_SQL = f"""WITH {_CHAIN}
SELECT * FROM (
  SELECT categoria, sk_item, unidade_medida, nome_padrao, compras, economia_conservadora,
    CAST(rank() OVER (PARTITION BY categoria ORDER BY economia_conservadora DESC) AS INTEGER)
      AS posicao
  FROM mart_savings WHERE preco_homogeneo AND compras >= 50)
WHERE posicao <= 5"""
LATEST_LINE_VERSIONS_SQL = f"""
WITH full_rows AS (
  SELECT {_LINE_COLS}, count(*) AS copies FROM contratacao_item GROUP BY ALL),
per_line AS (
  SELECT ano, id_compra_item, sum(copies) AS n_rows, count(*) AS versions,
    count(*) FILTER (WHERE data_inclusao_pncp = latest) AS at_latest
  FROM (SELECT *, max(data_inclusao_pncp) OVER (PARTITION BY ano, id_compra_item) AS latest
        FROM full_rows)
  GROUP BY ano, id_compra_item)
SELECT ano, CAST(sum(n_rows) AS BIGINT) AS linhas, count(*) AS linhas_distintas,
  CAST(sum(n_rows) - sum(versions) AS BIGINT) AS copias_exatas,
  CAST(sum(versions) - count(*) AS BIGINT) AS versoes_substituidas,
  count(*) FILTER (WHERE versions >= 2) AS republicadas,
  count(*) FILTER (WHERE at_latest >= 2) AS empates
FROM per_line GROUP BY ano"""
PROFILE_COVERAGE_SQL = f"""
SELECT ano, count(*) AS linhas,
  round(100.0 * count(*) FILTER (WHERE codigo_item_catalogo IS NOT NULL) / count(*), 2)
    AS pct_catalogo,
  round(100.0 * count(*) FILTER (WHERE indicador_tem_resultado) / count(*), 2) AS pct_resultado,
  round(100.0 * count(*) FILTER (WHERE id_fornecedor IS NOT NULL) / count(*), 2)
    AS pct_fornecedor,
  round(100.0 * count(*) FILTER (WHERE valor_unitario_resultado > 0) / count(*), 2) AS pct_preco,
  round(100.0 * count(*) FILTER (WHERE coalesce({_trim('unidade_medida')}, '') <> '')
        / count(*), 2) AS pct_unidade
FROM contratacao_item GROUP BY ano"""
PROFILE_GROUPS_SQL = f"""
WITH latest_item AS (
  SELECT codigo_item, codigo_grupo FROM (
    SELECT *, row_number() OVER (PARTITION BY codigo_item ORDER BY data_extracao DESC NULLS LAST,
        descricao_item DESC NULLS LAST, {_desc(_CATALOG_REST)}) AS rn
    FROM catalogo_material)
  WHERE rn = 1),
rows AS (
  SELECT c.codigo_grupo, l.codigo_item_catalogo, l.cnpj_orgao, l.id_fornecedor
  FROM contratacao_item l JOIN latest_item c ON l.codigo_item_catalogo = c.codigo_item
  WHERE l.ano IN (2024, 2025)),
per_item AS (SELECT codigo_grupo, codigo_item_catalogo, count(*) AS n FROM rows GROUP BY ALL)
SELECT p.codigo_grupo, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS itens,
  (SELECT count(DISTINCT cnpj_orgao) FROM rows r WHERE r.codigo_grupo = p.codigo_grupo) AS orgaos,
  (SELECT count(DISTINCT id_fornecedor) FROM rows r WHERE r.codigo_grupo = p.codigo_grupo)
    AS fornecedores,
  count(*) FILTER (WHERE n >= 20) AS itens_20_mais
FROM per_item p GROUP BY p.codigo_grupo"""

RULE_FACT_UNIQUE_KEY_SQL = f"""WITH {_CHAIN}
SELECT id_compra_item, count(*) AS vezes FROM fact GROUP BY id_compra_item HAVING count(*) > 1"""
RULE_FACT_POSITIVE_SQL = f"""WITH {_CHAIN}
SELECT id_compra_item, quantidade, valor_unitario, valor_total FROM fact
WHERE NOT coalesce(quantidade > 0 AND valor_unitario > 0 AND valor_total > 0, false)"""
RULE_FACT_TOTAL_EQ_PRICE_QTY_SQL = f"""WITH {_CHAIN}
SELECT id_compra_item, quantidade, valor_unitario, valor_total FROM fact
WHERE abs(valor_total - valor_unitario * quantidade) > 0.01 * abs(valor_total)"""
RULE_SUPPLIER_CNPJ_VALID_SQL = f"""WITH {_CHAIN}
SELECT id_fornecedor FROM docs WHERE cnpj_valido = false"""
RULE_PERSON_MASKED_SQL = f"""WITH {_CHAIN}
SELECT sk_fornecedor, documento, nome FROM dim_supplier
WHERE tipo_documento = 'CPF'
  AND NOT (coalesce(starts_with(documento, 'PF-'), false) AND coalesce(nome = 'Pessoa física', false))"""
RULE_REFERENCE_COHERENT_SQL = f"""WITH {_CHAIN}
SELECT id_compra_item, preco_p25, preco_mediano, preco_p75, compras_comparaveis FROM fact
WHERE comparavel AND NOT (coalesce(preco_p25 <= preco_mediano AND preco_mediano <= preco_p75, false)
                          AND coalesce(compras_comparaveis >= 10, false)
                          AND NOT coalesce(preco_suspeito, false))"""
RULE_SAVINGS_COHERENT_SQL = f"""WITH {_CHAIN}
SELECT sk_item, unidade_medida, gasto, economia_teto, economia_conservadora FROM mart_savings
WHERE NOT coalesce(economia_conservadora >= 0 AND economia_conservadora <= economia_teto
                   AND economia_teto <= gasto, false)"""
RULE_SHARES_SUM_TO_ONE_SQL = f"""WITH {_CHAIN}
SELECT categoria, sum(participacao) AS soma FROM mart_supplier GROUP BY categoria
HAVING NOT coalesce(abs(sum(participacao) - 1) <= 0.0001, false)"""
RULE_DIM_UNIQUE_KEYS_SQL = f"""WITH {_CHAIN}
SELECT 'dim_item' AS dimensao, codigo_item AS chave, count(*) AS vezes FROM dim_item
GROUP BY codigo_item HAVING count(*) > 1
UNION ALL
SELECT 'dim_fornecedor', documento, count(*) FROM dim_supplier GROUP BY documento HAVING count(*) > 1
UNION ALL
SELECT 'dim_orgao', cnpj_orgao, count(*) FROM dim_agency GROUP BY cnpj_orgao HAVING count(*) > 1"""

_MEASURES = """
  sum(valor_total) AS gasto,
  nullif(count(*), 0) AS itens,
  nullif(count(DISTINCT sk_fornecedor), 0) AS fornecedores,
  nullif(count(DISTINCT sk_orgao), 0) AS orgaos,
  nullif(count(*) FILTER (WHERE comparavel), 0) AS compras_comparaveis,
  sum(valor_total) FILTER (WHERE comparavel) AS gasto_comparavel,
  nullif(count(*) FILTER (WHERE comparavel AND valor_unitario > preco_p75), 0) AS compras_acima_p75,
  sum(valor_total) FILTER (WHERE comparavel AND valor_unitario > preco_p75) AS gasto_acima_p75,
  nullif(count(*) FILTER (WHERE preco_suspeito), 0) AS itens_preco_suspeito,
  sum(greatest(valor_unitario - preco_mediano, 0.0) * quantidade) FILTER (WHERE comparavel)
    AS economia_teto,
  sum(greatest(valor_unitario - preco_p75, 0.0) * quantidade) FILTER (WHERE comparavel)
    AS economia_conservadora,
  sum(greatest(valor_unitario - preco_p75, 0.0) * quantidade)
    FILTER (WHERE comparavel AND preco_homogeneo) AS economia_defensavel,
  sum(valor_total) FILTER (WHERE comparavel AND preco_homogeneo) AS gasto_homogeneo"""

MEASURES_BY_CATEGORY_SQL = f"""WITH {_CHAIN},
m AS (SELECT categoria, {_MEASURES} FROM fact_cat GROUP BY categoria),
per_supplier AS (SELECT categoria, sk_fornecedor, sum(valor_total) AS g FROM fact_cat
                 GROUP BY categoria, sk_fornecedor),
h AS (SELECT p.categoria, sum(pow(p.g * 100 / t.t, 2)) AS hhi FROM per_supplier p
      JOIN (SELECT categoria, sum(g) AS t FROM per_supplier GROUP BY categoria) t
        ON p.categoria = t.categoria GROUP BY p.categoria)
SELECT m.categoria, gasto, itens, fornecedores, orgaos, gasto / nullif(itens, 0) AS ticket_medio,
  hhi, compras_comparaveis, gasto_comparavel, compras_acima_p75, gasto_acima_p75,
  itens_preco_suspeito, economia_teto, economia_conservadora, economia_defensavel,
  gasto_homogeneo, economia_defensavel / nullif(gasto_homogeneo, 0) AS pct_defensavel,
  economia_conservadora / nullif(gasto_acima_p75 - economia_conservadora, 0) AS agio_medio_p75
FROM m LEFT JOIN h ON m.categoria = h.categoria"""
MEASURE_SUPPLIER_RANKING_SQL = f"""WITH {_CHAIN},
a AS (SELECT categoria, sk_fornecedor,
        CAST(sum(CAST(valor_total AS DECIMAL(38, 12))) AS DOUBLE) AS gasto FROM fact_cat
      GROUP BY categoria, sk_fornecedor),
r AS (SELECT categoria, sk_fornecedor, gasto,
        gasto / sum(gasto) OVER (PARTITION BY categoria) AS participacao,
        dense_rank() OVER (PARTITION BY categoria ORDER BY gasto DESC NULLS LAST) AS posicao,
        CASE WHEN gasto IS NOT NULL THEN
          sum(gasto) OVER (PARTITION BY categoria ORDER BY gasto DESC NULLS LAST
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          / sum(gasto) OVER (PARTITION BY categoria) END AS participacao_acumulada
      FROM a)
SELECT *, CASE WHEN participacao_acumulada - participacao < 0.80 THEN 'A'
               WHEN participacao_acumulada - participacao < 0.95 THEN 'B' ELSE 'C' END AS classe_abc
FROM r"""
MEASURE_PRICE_BY_GROUP_SQL = f"""WITH {_CHAIN}
SELECT sk_item, unidade_medida, min(preco_p25) AS preco_p25, min(preco_p75) AS preco_p75,
  min(valor_unitario) AS menor_preco, max(valor_unitario) AS maior_preco,
  quantile_cont(valor_unitario, 0.5) AS preco_mediano_pago,
  min(preco_p75) / nullif(min(preco_p25), 0) AS dispersao
FROM fact WHERE comparavel GROUP BY sk_item, unidade_medida"""
MEASURE_MONTHLY_SPEND_SQL = f"""WITH {_CHAIN},
months AS (SELECT DISTINCT inicio_do_mes FROM dim_time),
spend AS (SELECT CAST(date_trunc('month', data) AS DATE) AS inicio_do_mes,
            sum(valor_total) AS gasto FROM fact GROUP BY 1),
cal AS (SELECT m.inicio_do_mes, s.gasto FROM months m LEFT JOIN spend s
          ON m.inicio_do_mes = s.inicio_do_mes)
SELECT c.inicio_do_mes, c.gasto, p.gasto AS gasto_mes_anterior,
  (c.gasto - p.gasto) / nullif(p.gasto, 0) AS variacao,
  sum(c.gasto) OVER (PARTITION BY year(c.inicio_do_mes) ORDER BY c.inicio_do_mes
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gasto_acumulado_ano
FROM cal c LEFT JOIN cal p ON p.inicio_do_mes = CAST(c.inicio_do_mes - INTERVAL 1 MONTH AS DATE)"""
CONTROL_TOTALS_BY_CATEGORY_SQL = f"""WITH {_CHAIN},
per_cat AS (SELECT categoria, sum(valor_total) AS gasto,
              sum(greatest(valor_unitario - preco_p75, 0.0) * quantidade)
                FILTER (WHERE comparavel AND preco_homogeneo) AS defensavel
            FROM fact_cat GROUP BY categoria),
per_supplier AS (SELECT categoria, sk_fornecedor, sum(valor_total) AS g FROM fact_cat
                 GROUP BY categoria, sk_fornecedor),
h AS (SELECT p.categoria, sum(pow(p.g * 100 / c.gasto, 2)) AS hhi FROM per_supplier p
      JOIN per_cat c ON p.categoria = c.categoria GROUP BY p.categoria)
SELECT 'categoria / ' || c.categoria || ' / Gasto Total' AS nome, c.gasto AS valor,
  false AS contagem FROM per_cat c JOIN h ON c.categoria = h.categoria
UNION ALL
SELECT 'categoria / ' || c.categoria || ' / Economia Defensável', c.defensavel, false
FROM per_cat c JOIN h ON c.categoria = h.categoria
UNION ALL
SELECT 'categoria / ' || c.categoria || ' / HHI', h.hhi, false
FROM per_cat c JOIN h ON c.categoria = h.categoria"""

_CONTROL = [
    ("Gasto Total", "sum(valor_total)", "false"),
    ("Itens Comprados", "count(*)", "true"),
    ("Fornecedores", "count(DISTINCT sk_fornecedor)", "true"),
    ("Órgãos", "count(DISTINCT sk_orgao)", "true"),
    ("Compras Comparáveis", "count(*) FILTER (WHERE comparavel)", "true"),
    ("Gasto Comparável", "sum(valor_total) FILTER (WHERE comparavel)", "false"),
    ("Itens com Preço Suspeito", "count(*) FILTER (WHERE preco_suspeito)", "true"),
    ("Economia Teto", "sum(greatest(valor_unitario - preco_mediano, 0.0) * quantidade) "
                      "FILTER (WHERE comparavel)", "false"),
    ("Economia Conservadora", "sum(greatest(valor_unitario - preco_p75, 0.0) * quantidade) "
                              "FILTER (WHERE comparavel)", "false"),
    ("Economia Defensável", "sum(greatest(valor_unitario - preco_p75, 0.0) * quantidade) "
                            "FILTER (WHERE comparavel AND preco_homogeneo)", "false"),
    ("Compras Acima do P75", "count(*) FILTER (WHERE comparavel AND valor_unitario > preco_p75)",
     "true"),
    ("Gasto Acima do P75", "sum(valor_total) FILTER (WHERE comparavel AND valor_unitario > preco_p75)",
     "false"),
]
CONTROL_TOTALS_SQL = f"""WITH {_CHAIN},
t AS (SELECT {", ".join(f'CAST({e} AS DOUBLE) AS c{i}' for i, (_, e, _) in enumerate(_CONTROL))},
        CAST(sum(valor_total) FILTER (WHERE comparavel AND preco_homogeneo) AS DOUBLE) AS hom
      FROM fact)
{" UNION ALL ".join(f"SELECT '{n}' AS nome, c{i} AS valor, {k} AS contagem FROM t"
                    for i, (n, _, k) in enumerate(_CONTROL))}
UNION ALL SELECT '% Economia Defensável', c9 / nullif(hom, 0), false FROM t
UNION ALL SELECT 'Ágio Médio sobre o P75', c8 / nullif(c11 - c8, 0), false FROM t"""
_TABLES = [("raw_catalogo", "cat_slice"), ("raw_item", "item_slice"),
           ("raw_contratacao", "header_slice"), ("raw_fornecedor", "registry_slice"),
           ("stg_fornecedor_documento", "docs"), ("stg_item", "stg_item"),
           ("stg_item_valido", "valid"), ("stg_contratacao", "stg_tender"),
           ("dim_item", "dim_item"), ("dim_fornecedor", "dim_supplier"),
           ("dim_orgao", "dim_agency"), ("dim_tempo", "dim_time"), ("fato_item_compra", "fact"),
           ("mart_gasto_fornecedor", "mart_supplier"), ("mart_preco_item", "price_groups"),
           ("mart_economia_item", "mart_savings"), ("mart_resumo_categoria", "category_rows"),
           ("qualidade_resumo", "funnel_rows")]
TABLE_ROW_COUNTS_SQL = f"""WITH {_CHAIN},
price_groups AS (SELECT DISTINCT sk_item, unidade_medida FROM fact WHERE comparavel),
category_rows AS (
  SELECT DISTINCT f.categoria FROM fact_cat f
  WHERE f.categoria IN (SELECT categoria FROM mart_supplier)
    AND f.categoria IN (SELECT categoria FROM mart_savings)),
funnel_rows AS (
  SELECT 1 AS n UNION ALL SELECT 2 UNION ALL SELECT 4 UNION ALL SELECT 5 UNION ALL SELECT 6
  UNION ALL SELECT 7
  UNION ALL SELECT 3 FROM (SELECT DISTINCT motivo_exclusao FROM stg_item
                          WHERE motivo_exclusao IS NOT NULL))
{" UNION ALL ".join(f"SELECT '{t}' AS tabela, count(*) AS linhas FROM {c}" for t, c in _TABLES)}"""
RULE_FACT_DIMS_PRESENT_SQL = f"""WITH {_CHAIN}
SELECT * FROM (
  SELECT f.id_compra_item,
    f.sk_item IS NULL OR f.sk_item NOT IN (SELECT sk_item FROM dim_item) AS sem_item,
    f.sk_fornecedor IS NULL OR f.sk_fornecedor NOT IN (SELECT sk_fornecedor FROM dim_supplier)
      AS sem_fornecedor,
    f.sk_orgao IS NULL OR f.sk_orgao NOT IN (SELECT sk_orgao FROM dim_agency) AS sem_orgao,
    f.data IS NULL OR f.data NOT IN (SELECT data FROM dim_time) AS sem_data
  FROM fact f)
WHERE sem_item OR sem_fornecedor OR sem_orgao OR sem_data"""
RULE_FACT_TOTAL_MATCHES_CLEAN_SQL = f"""WITH {_CHAIN},
a AS (SELECT count(*) AS linhas_fato, round(sum(valor_total), 2) AS valor_fato FROM fact),
b AS (SELECT count(*) AS linhas_limpas, round(sum(valor_total), 2) AS valor_limpo FROM valid)
SELECT linhas_fato, linhas_limpas, valor_fato, valor_limpo FROM a, b
WHERE linhas_fato <> linhas_limpas OR valor_fato IS DISTINCT FROM valor_limpo"""
RULE_SLICE_EQUALS_SOURCE_SQL = f"""WITH {_CHAIN},
src AS (SELECT ano, count(*) AS n FROM contratacao_item
        WHERE ano IN (2024, 2025) AND codigo_item_catalogo IN (SELECT codigo_item FROM cat_slice)
        GROUP BY ano),
st AS (SELECT ano, count(*) AS n FROM item_slice GROUP BY ano)
SELECT coalesce(src.ano, st.ano) AS ano, src.n AS linhas_na_origem, st.n AS linhas_no_recorte
FROM src FULL OUTER JOIN st ON src.ano = st.ano
WHERE src.n IS DISTINCT FROM st.n"""
_STAR = """star AS (
  SELECT f.*, i.codigo_item, i.categoria, i.nome_padrao, s.documento, s.nome, o.nome_orgao,
    CAST(date_trunc('month', f.data) AS DATE) AS inicio_do_mes
  FROM fact f LEFT JOIN dim_item i ON f.sk_item = i.sk_item
  LEFT JOIN dim_supplier s ON f.sk_fornecedor = s.sk_fornecedor
  LEFT JOIN dim_agency o ON f.sk_orgao = o.sk_orgao)"""
REPORT_KPIS_SQL = f"""WITH {_CHAIN}, {_STAR},
m AS (SELECT {_MEASURES} FROM star),
per_supplier AS (SELECT sk_fornecedor, sum(valor_total) AS g FROM star GROUP BY sk_fornecedor),
h AS (SELECT sum(pow(g * 100 / (SELECT sum(g) FROM per_supplier), 2)) AS hhi FROM per_supplier)
SELECT gasto, itens, fornecedores, orgaos, hhi, gasto_acima_p75,
  economia_conservadora / nullif(gasto_acima_p75 - economia_conservadora, 0) AS agio_medio_p75,
  compras_comparaveis, gasto_comparavel, itens_preco_suspeito, economia_defensavel,
  economia_defensavel / nullif(gasto_homogeneo, 0) AS pct_defensavel, economia_conservadora,
  economia_teto
FROM m, h"""
REPORT_TOP_SUPPLIERS_SQL = f"""WITH {_CHAIN}, {_STAR},
a AS (SELECT documento, nome, CAST(sum(CAST(valor_total AS DECIMAL(38, 12))) AS DOUBLE) AS gasto
      FROM star GROUP BY documento, nome),
r AS (SELECT documento, nome, gasto, gasto / sum(gasto) OVER () AS participacao,
        dense_rank() OVER (ORDER BY gasto DESC NULLS LAST) AS posicao,
        rank() OVER (ORDER BY gasto DESC NULLS LAST) AS corte,
        CASE WHEN gasto IS NOT NULL THEN
          sum(gasto) OVER (ORDER BY gasto DESC NULLS LAST
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          / sum(gasto) OVER () END AS participacao_acumulada
      FROM a)
SELECT documento, nome, posicao, gasto, participacao, participacao_acumulada,
  CASE WHEN participacao_acumulada - participacao < 0.80 THEN 'A'
       WHEN participacao_acumulada - participacao < 0.95 THEN 'B' ELSE 'C' END AS classe_abc
FROM r WHERE corte <= 8"""
REPORT_SPEND_BREAKDOWNS_SQL = f"""WITH {_CHAIN}, {_STAR},
c AS (SELECT 'categoria' AS visao, CAST(categoria AS VARCHAR) AS chave, sum(valor_total) AS gasto
      FROM star GROUP BY categoria),
m AS (SELECT 'mes' AS visao, strftime(inicio_do_mes, '%Y-%m-%d') AS chave,
        sum(valor_total) AS gasto FROM star GROUP BY inicio_do_mes),
u AS (SELECT 'uf' AS visao, sigla_uf AS chave, gasto FROM (
        SELECT sigla_uf, sum(valor_total) AS gasto,
          rank() OVER (ORDER BY sum(valor_total) DESC) AS r
        FROM star GROUP BY sigla_uf HAVING sum(valor_total) IS NOT NULL)
      WHERE r <= 8)
SELECT * FROM c
UNION ALL SELECT * FROM m WHERE gasto IS NOT NULL
UNION ALL SELECT * FROM u"""

_ABOVE = "comparavel AND valor_unitario > preco_p75"
_DEFENSIBLE = ("sum(greatest(valor_unitario - preco_p75, 0.0) * quantidade) "
               "FILTER (WHERE comparavel AND preco_homogeneo)")
REPORT_PRICE_ITEMS_SQL = f"""WITH {_CHAIN}, {_STAR},
codes AS (SELECT codigo_item FROM (
  SELECT codigo_item, rank() OVER (ORDER BY sum(valor_total) FILTER (WHERE {_ABOVE}) DESC) AS r
  FROM star GROUP BY codigo_item
  HAVING sum(valor_total) FILTER (WHERE {_ABOVE}) > 0) WHERE r <= 15)
SELECT nome_padrao, codigo_item, unidade_medida, count(*) AS compras,
  min(preco_p25) AS preco_p25, min(preco_mediano) AS preco_mediano, min(preco_p75) AS preco_p75,
  min(preco_p75) / nullif(min(preco_p25), 0) AS dispersao,
  sum(valor_total) FILTER (WHERE valor_unitario > preco_p75) AS gasto_acima_p75
FROM star WHERE comparavel AND codigo_item IN (SELECT codigo_item FROM codes)
GROUP BY nome_padrao, codigo_item, unidade_medida"""
REPORT_PRICE_BY_AGENCY_SQL = f"""WITH {_CHAIN}, {_STAR}
SELECT 'categoria' AS visao, categoria AS chave, g AS gasto_acima_p75 FROM (
  SELECT categoria, sum(valor_total) FILTER (WHERE {_ABOVE}) AS g FROM star GROUP BY categoria)
UNION ALL
SELECT 'orgao', nome_orgao, g FROM (
  SELECT nome_orgao, g, rank() OVER (ORDER BY g DESC) AS r FROM (
    SELECT nome_orgao, sum(valor_total) FILTER (WHERE {_ABOVE}) AS g FROM star GROUP BY nome_orgao)
  WHERE g IS NOT NULL)
WHERE r <= 8"""
REPORT_SAVINGS_SQL = f"""WITH {_CHAIN}, {_STAR}
SELECT 'item' AS visao, nome_padrao AS chave, d AS economia_defensavel,
  CAST(NULL AS DOUBLE) AS gasto_homogeneo, CAST(NULL AS DOUBLE) AS pct_defensavel FROM (
  SELECT nome_padrao, d, rank() OVER (ORDER BY d DESC) AS r FROM (
    SELECT nome_padrao, {_DEFENSIBLE} AS d FROM star GROUP BY nome_padrao) WHERE d IS NOT NULL)
WHERE r <= 15
UNION ALL
SELECT 'orgao', nome_orgao, d, h, d / nullif(h, 0) FROM (
  SELECT nome_orgao, d, h, rank() OVER (ORDER BY d DESC) AS r FROM (
    SELECT nome_orgao, {_DEFENSIBLE} AS d,
      sum(valor_total) FILTER (WHERE comparavel AND preco_homogeneo) AS h
    FROM star GROUP BY nome_orgao) WHERE d IS NOT NULL)
WHERE r <= 8"""
REPORT_SAVINGS_BY_CATEGORY_SQL = f"""WITH {_CHAIN}, {_STAR}
SELECT categoria, teto AS economia_teto, cons AS economia_conservadora,
  d AS economia_defensavel, d / nullif(h, 0) AS pct_defensavel FROM (
  SELECT categoria,
    sum(greatest(valor_unitario - preco_mediano, 0.0) * quantidade) FILTER (WHERE comparavel) AS teto,
    sum(greatest(valor_unitario - preco_p75, 0.0) * quantidade) FILTER (WHERE comparavel) AS cons,
    {_DEFENSIBLE} AS d,
    sum(valor_total) FILTER (WHERE comparavel AND preco_homogeneo) AS h
  FROM star GROUP BY categoria)
WHERE teto IS NOT NULL OR cons IS NOT NULL OR d IS NOT NULL"""

FLATTEN_REFERENCE_SQL = """
WITH RECURSIVE nodes AS (
  SELECT r.arquivo, j.id, j.parent, j.key, j.type, j.atom
  FROM referencia_aceita r, json_tree(r.conteudo) j),
paths AS (
  SELECT arquivo, id, key AS nome FROM nodes WHERE parent = 0
  UNION ALL
  SELECT n.arquivo, n.id, p.nome || ' / ' || n.key
  FROM nodes n JOIN paths p ON n.arquivo = p.arquivo AND n.parent = p.id)
SELECT p.nome, CAST(n.atom AS DOUBLE) AS valor, n.type IN ('UBIGINT', 'BIGINT') AS contagem
FROM paths p JOIN nodes n ON p.arquivo = n.arquivo AND p.id = n.id
WHERE n.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')"""
DRIFT_COMPARE_SQL = f"""
WITH ref AS ({FLATTEN_REFERENCE_SQL}),
cur AS (
  SELECT 'total / ' || nome AS nome, valor, contagem FROM ({CONTROL_TOTALS_SQL})
  UNION ALL SELECT nome, valor, contagem FROM ({CONTROL_TOTALS_BY_CATEGORY_SQL})
  UNION ALL SELECT tabela, CAST(linhas AS DOUBLE), true FROM ({TABLE_ROW_COUNTS_SQL}))
SELECT coalesce(r.nome, c.nome) AS nome, r.valor AS referencia, c.valor AS atual,
  CASE WHEN r.valor <> 0 THEN (c.valor - r.valor) / abs(r.valor) END AS variacao
FROM ref r FULL OUTER JOIN cur c ON r.nome = c.nome
WHERE r.nome IS NULL OR c.nome IS NULL
   OR CASE WHEN r.contagem AND c.contagem THEN r.valor IS DISTINCT FROM c.valor
           ELSE coalesce(abs(c.valor - r.valor) > 1e-12 * greatest(abs(r.valor), abs(c.valor)),
                         r.valor IS DISTINCT FROM c.valor) END"""
HOMOGENEOUS_GROUPS_SQL = f"""WITH {_CHAIN}
SELECT categoria, count(*) AS grupos, count(*) FILTER (WHERE preco_homogeneo) AS grupos_homogeneos,
  sum(gasto) AS gasto, coalesce(sum(gasto) FILTER (WHERE preco_homogeneo), 0.0) AS gasto_homogeneo,
  coalesce(sum(economia_conservadora) FILTER (WHERE preco_homogeneo), 0.0) AS economia_homogenea
FROM mart_savings GROUP BY categoria"""
REPORT_SPEND_KPIS_BY_MONTH_SQL = f"""WITH {_CHAIN}, {_STAR},
m AS (SELECT inicio_do_mes, sum(valor_total) AS gasto, nullif(count(*), 0) AS itens,
        nullif(count(DISTINCT sk_fornecedor), 0) AS fornecedores,
        nullif(count(DISTINCT sk_orgao), 0) AS orgaos
      FROM star WHERE inicio_do_mes IS NOT NULL GROUP BY inicio_do_mes),
per_supplier AS (SELECT inicio_do_mes, sk_fornecedor, sum(valor_total) AS g FROM star
                 WHERE inicio_do_mes IS NOT NULL GROUP BY inicio_do_mes, sk_fornecedor),
h AS (SELECT p.inicio_do_mes, sum(pow(p.g * 100 / t.t, 2)) AS hhi FROM per_supplier p
      JOIN (SELECT inicio_do_mes, sum(g) AS t FROM per_supplier GROUP BY inicio_do_mes) t
        ON p.inicio_do_mes = t.inicio_do_mes GROUP BY p.inicio_do_mes)
SELECT c.inicio_do_mes, m.gasto, m.itens, m.fornecedores, m.orgaos,
  m.gasto / nullif(m.itens, 0) AS ticket_medio, h.hhi
FROM (SELECT DISTINCT inicio_do_mes FROM dim_time) c
LEFT JOIN m ON c.inicio_do_mes = m.inicio_do_mes
LEFT JOIN h ON c.inicio_do_mes = h.inicio_do_mes"""
MEASURE_SUPPLIER_POSITION_BY_AGENCY_SQL = f"""WITH {_CHAIN},
a AS (SELECT sk_orgao, sk_fornecedor,
        CAST(sum(CAST(valor_total AS DECIMAL(38, 12))) AS DOUBLE) AS gasto FROM fact
      GROUP BY sk_orgao, sk_fornecedor),
r AS (SELECT sk_orgao, sk_fornecedor, gasto,
        gasto / sum(gasto) OVER (PARTITION BY sk_orgao) AS participacao,
        dense_rank() OVER (PARTITION BY sk_orgao ORDER BY gasto DESC NULLS LAST) AS posicao,
        CASE WHEN gasto IS NOT NULL THEN
          sum(gasto) OVER (PARTITION BY sk_orgao ORDER BY gasto DESC NULLS LAST
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          / sum(gasto) OVER (PARTITION BY sk_orgao) END AS participacao_acumulada
      FROM a)
SELECT *, CASE WHEN participacao_acumulada - participacao < 0.80 THEN 'A'
               WHEN participacao_acumulada - participacao < 0.95 THEN 'B' ELSE 'C' END AS classe_abc
FROM r"""

MEASURES_IN_CONTEXT_SQL = f"""WITH {_CHAIN},
f AS (SELECT *, CAST(year(data) AS BIGINT) AS ano FROM fact_cat),
m AS (SELECT categoria, sigla_uf, ano, {_MEASURES}, quantile_cont(valor_unitario, 0.5) FILTER (WHERE comparavel) AS preco_mediano
      FROM f GROUP BY CUBE (categoria, sigla_uf, ano)),
g AS (SELECT categoria, sigla_uf, ano, sk_fornecedor, sum(valor_total) AS g FROM f
      GROUP BY sk_fornecedor, CUBE (categoria, sigla_uf, ano)),
h AS (SELECT categoria, sigla_uf, ano, sum(pow(g * 100 / t, 2)) AS hhi
      FROM (SELECT *, sum(g) OVER (PARTITION BY categoria, sigla_uf, ano) AS t FROM g) GROUP BY categoria, sigla_uf, ano)
SELECT m.categoria, m.sigla_uf, m.ano, gasto, itens, fornecedores, orgaos, gasto / nullif(itens, 0) AS ticket_medio,
  hhi, compras_comparaveis, gasto_comparavel, compras_acima_p75, gasto_acima_p75,
  itens_preco_suspeito, economia_teto, economia_conservadora, economia_defensavel,
  gasto_homogeneo, economia_defensavel / nullif(gasto_homogeneo, 0) AS pct_defensavel,
  economia_conservadora / nullif(gasto_acima_p75 - economia_conservadora, 0) AS agio_medio_p75, preco_mediano
FROM m LEFT JOIN h ON m.categoria IS NOT DISTINCT FROM h.categoria AND m.sigla_uf IS NOT DISTINCT FROM h.sigla_uf
  AND m.ano IS NOT DISTINCT FROM h.ano"""

# Suppliers of size ME in 2025, by month and category and by month alone.
RELATIVE_MEASURES_IN_CONTEXT_SQL = f"""WITH {_CHAIN}, {_STAR},
p AS (SELECT t.*, porte FROM star t JOIN dim_supplier USING (sk_fornecedor)),
a AS (SELECT inicio_do_mes, categoria, grouping(categoria) AS nivel, documento, porte,
        CAST(sum(CAST(valor_total AS DECIMAL(38, 12))) AS DOUBLE) AS gasto
      FROM p GROUP BY GROUPING SETS ((inicio_do_mes, categoria, documento, porte), (inicio_do_mes, documento, porte))),
b AS (SELECT inicio_do_mes, categoria, grouping(categoria) AS nivel, documento,
        min(preco_p25) FILTER (WHERE comparavel) AS preco_p25, min(preco_p75) FILTER (WHERE comparavel) AS preco_p75,
        min(valor_unitario) FILTER (WHERE comparavel) AS menor_preco, max(valor_unitario) FILTER (WHERE comparavel) AS maior_preco
      FROM p GROUP BY GROUPING SETS ((inicio_do_mes, categoria, documento), (inicio_do_mes, documento))),
r AS (SELECT *, gasto / sum(gasto) OVER w AS participacao,
        dense_rank() OVER (w ORDER BY gasto DESC NULLS LAST) AS posicao,
        CASE WHEN gasto IS NOT NULL THEN sum(gasto) OVER (w ORDER BY gasto DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          / sum(gasto) OVER w END AS participacao_acumulada
      FROM a WINDOW w AS (PARTITION BY inicio_do_mes, nivel, categoria)),
y AS (SELECT r.*, (SELECT sum(x.gasto) FROM a x WHERE x.documento = r.documento AND x.nivel = r.nivel
          AND x.categoria IS NOT DISTINCT FROM r.categoria AND x.inicio_do_mes = r.inicio_do_mes - INTERVAL 1 MONTH) AS gasto_mes_anterior,
        (SELECT sum(x.gasto) FROM a x WHERE x.documento = r.documento AND x.nivel = r.nivel AND x.categoria IS NOT DISTINCT FROM r.categoria
          AND year(x.inicio_do_mes) = year(r.inicio_do_mes) AND x.inicio_do_mes <= r.inicio_do_mes) AS gasto_acumulado_ano
      FROM r WHERE porte = 'ME' AND year(inicio_do_mes) = 2025)
SELECT y.inicio_do_mes, y.categoria, y.documento, participacao, posicao, participacao_acumulada,
  CASE WHEN participacao_acumulada - participacao < 0.80 THEN 'A' WHEN participacao_acumulada - participacao < 0.95 THEN 'B' ELSE 'C' END AS classe_abc,
  gasto_mes_anterior, (gasto - gasto_mes_anterior) / nullif(gasto_mes_anterior, 0) AS variacao, gasto_acumulado_ano,
  preco_p25, preco_p75, menor_preco, maior_preco, preco_p75 / nullif(preco_p25, 0) AS dispersao
FROM y JOIN b ON y.inicio_do_mes = b.inicio_do_mes AND y.nivel = b.nivel AND y.documento = b.documento AND y.categoria IS NOT DISTINCT FROM b.categoria"""

BASE_UNIT_PRICES_SQL = f"""WITH {_CHAIN},
u AS (SELECT *, string_split(unidade_medida, ' ') AS w FROM v0),
n AS (SELECT *, w[-1] AS medida, CASE WHEN len(w) = 1 THEN 1.0
        WHEN regexp_full_match(w[-2], '[0-9]+(,[0-9]+)?') THEN CAST(replace(w[-2], ',', '.') AS DOUBLE) ELSE 0 END AS numero FROM u),
b AS (SELECT *, CASE WHEN numero <= 0 THEN NULL
        WHEN medida IN ('UN', 'UND', 'UNID', 'UNIDADE', 'UNIDADES') THEN 'UN'
        WHEN medida IN ('FL', 'FOLHA', 'FOLHAS') THEN 'FL' WHEN medida IN ('L', 'LT', 'LITRO', 'LITROS', 'ML') THEN 'L'
        WHEN medida IN ('M', 'METRO', 'METROS') THEN 'M' END AS base FROM n),
r0 AS (SELECT codigo_item, unidade_medida, coalesce(base, unidade_medida) AS unidade_base,
        CASE WHEN base IS NULL THEN 1.0 WHEN medida = 'ML' THEN numero * 0.001 ELSE numero END AS fator,
        valor_unitario, quantidade FROM b),
r AS (SELECT *, valor_unitario / fator AS preco, quantidade * fator AS qtd FROM r0),
g AS (SELECT codigo_item, unidade_base, count(*) AS n, quantile_cont(preco, 0.5) AS m FROM r GROUP BY ALL),
s AS (SELECT r.*, coalesce(n >= 10 AND (preco > 10.0 * m OR preco < m / 10.0), false) AS suspeito
      FROM r JOIN g USING (codigo_item, unidade_base)),
q AS (SELECT codigo_item, unidade_base, count(*) AS compras, count(DISTINCT unidade_medida) AS embalagens,
        count(*) FILTER (WHERE NOT suspeito) AS compras_comparaveis,
        quantile_cont(preco, 0.25) FILTER (WHERE NOT suspeito) AS preco_p25,
        quantile_cont(preco, 0.5) FILTER (WHERE NOT suspeito) AS preco_mediano,
        quantile_cont(preco, 0.75) FILTER (WHERE NOT suspeito) AS preco_p75 FROM s GROUP BY ALL),
e AS (SELECT codigo_item, unidade_base, sum(greatest(preco - preco_p75, 0.0) * qtd) AS economia
      FROM s JOIN q USING (codigo_item, unidade_base) WHERE NOT suspeito GROUP BY ALL)
SELECT q.*, coalesce(preco_p75 / nullif(preco_p25, 0) <= 2.0, false) AS preco_homogeneo,
  CASE WHEN compras_comparaveis >= 10 THEN economia END AS economia_conservadora
FROM q LEFT JOIN e USING (codigo_item, unidade_base)"""

SCREEN_OPEN_LINES_SQL = f"""WITH {_CHAIN},
ref AS (SELECT DISTINCT codigo_item, unidade_medida, preco_p75 FROM valid WHERE compras_comparaveis >= 10 AND preco_homogeneo)
SELECT s.id_compra_item, s.cnpj_orgao, s.codigo_item, s.unidade_medida, s.valor_unitario_estimado, preco_p75,
  l.quantidade AS quantidade_estimada, (s.valor_unitario_estimado - preco_p75) * l.quantidade AS excesso
FROM stg_item s JOIN latest_line l ON s.id_compra_item = l.id_compra_item
JOIN ref ON s.codigo_item = ref.codigo_item AND s.unidade_medida = ref.unidade_medida
WHERE s.situacao_item = 'Em andamento' AND coalesce(s.nome_tipo_item, 'Material') = 'Material'
  AND s.valor_unitario_estimado > preco_p75"""

# The fact of a full run over all lines received.
INCREMENTAL_REFRESH_SQL = f"""WITH recebidas AS (SELECT * FROM contratacao_item UNION ALL SELECT * FROM contratacao_item_entrega),
{_CHAIN.replace('FROM contratacao_item', 'FROM recebidas')}
SELECT id_compra_item, codigo_item, documento, cnpj_orgao, data, unidade_medida, quantidade, valor_unitario, valor_total,
  preco_suspeito, compras_comparaveis, preco_p25, preco_mediano, preco_p75, comparavel
FROM fact JOIN dim_item USING (sk_item) JOIN dim_supplier USING (sk_fornecedor) JOIN dim_agency USING (sk_orgao)"""

EXPLAIN_SPEND_CHANGE_SQL = f"""WITH {_CHAIN},
g AS (SELECT categoria, sk_item, unidade_medida,
        sum(valor_total) FILTER (WHERE year(data) = 2024) AS s0, sum(valor_total) FILTER (WHERE year(data) = 2025) AS s1,
        sum(quantidade) FILTER (WHERE year(data) = 2024) AS q0, sum(quantidade) FILTER (WHERE year(data) = 2025) AS q1
      FROM fact_cat WHERE NOT preco_suspeito AND valor_total IS NOT NULL AND year(data) IN (2024, 2025) GROUP BY ALL)
SELECT categoria, coalesce(sum(s0), 0.0) AS gasto_2024, coalesce(sum(s1), 0.0) AS gasto_2025,
  coalesce(sum((s1 / q1 - s0 / q0) * q1), 0.0) AS efeito_preco, coalesce(sum((q1 - q0) * s0 / q0), 0.0) AS efeito_quantidade,
  coalesce(sum(s1) FILTER (WHERE s0 IS NULL), 0.0) AS itens_novos, coalesce(-sum(s0) FILTER (WHERE s1 IS NULL), 0.0) AS itens_encerrados
FROM g GROUP BY categoria"""

# The clean layer of the lines published up to the end of each month.
_BY_MONTH = (_CHAIN[:_CHAIN.index("v0 AS (")].rstrip().rstrip(",")
    .replace("PARTITION BY id_compra_item ORDER BY", "PARTITION BY mes_publicacao, id_compra_item ORDER BY")
    .replace("    FROM item_slice)\n  WHERE rn = 1),\nstg_item", "    FROM item_slice JOIN meses ON data_inclusao_pncp < mes_publicacao + INTERVAL 1 MONTH)\n  WHERE rn = 1),\nstg_item")
    .replace("SELECT id_compra_item, id_compra, ano AS ano_compra", "SELECT mes_publicacao, id_compra_item, id_compra, ano AS ano_compra")
    .replace("latest_line AS (", """meses AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(data_inclusao_pncp)), max(data_inclusao_pncp), INTERVAL 1 MONTH)) AS DATE)
      AS mes_publicacao FROM item_slice),
latest_line AS ("""))
SPEND_REVISIONS_SQL = f"""WITH {_BY_MONTH},
m AS (SELECT mes_publicacao, CAST(date_trunc('month', data_resultado) AS DATE) AS mes_resultado, count(*) AS linhas, sum(valor_total) AS gasto
      FROM stg_item WHERE motivo_exclusao IS NULL GROUP BY ALL)
SELECT m.*, f.gasto AS gasto_final, m.gasto / nullif(f.gasto, 0) AS completude
FROM m LEFT JOIN m f ON f.mes_resultado = m.mes_resultado AND f.mes_publicacao = (SELECT max(mes_publicacao) FROM meses)"""

PRICE_REGISTRATION_SAVINGS_SQL = f"""WITH {_CHAIN},
h AS (SELECT id_compra, indicador_srp AS srp FROM header_slice QUALIFY row_number() OVER (PARTITION BY id_compra
        ORDER BY data_publicacao_pncp DESC NULLS LAST, nome_orgao DESC NULLS LAST, indicador_srp DESC NULLS LAST) = 1),
f AS (SELECT fact.*, srp FROM fact JOIN h USING (id_compra) WHERE comparavel AND preco_homogeneo AND srp IS NOT NULL),
g AS (SELECT sk_item, unidade_medida, count(*) FILTER (WHERE srp) AS compras_registro, count(*) FILTER (WHERE NOT srp) AS compras_avulsas,
        quantile_cont(valor_unitario, 0.5) FILTER (WHERE srp) AS preco_registro, quantile_cont(valor_unitario, 0.5) FILTER (WHERE NOT srp) AS preco_avulso
      FROM f GROUP BY ALL)
SELECT codigo_item, unidade_medida, compras_registro, compras_avulsas, preco_registro, preco_avulso,
  sum(valor_unitario * quantidade) AS gasto_avulso, sum(greatest(valor_unitario - preco_registro, 0) * quantidade) AS economia
FROM g JOIN f USING (sk_item, unidade_medida) JOIN dim_item USING (sk_item)
WHERE compras_registro >= 10 AND compras_avulsas >= 1 AND NOT srp GROUP BY ALL"""

REPLACE_TAIL_SUPPLIERS_SQL = f"""WITH {_CHAIN},
f AS (SELECT fact_cat.*, classe_abc FROM fact_cat JOIN mart_supplier USING (categoria, sk_fornecedor)),
a AS (SELECT sk_item, unidade_medida, quantile_cont(valor_unitario, 0.5) AS preco_a FROM f WHERE classe_abc = 'A' AND comparavel GROUP BY ALL),
c AS (SELECT f.*, CASE WHEN comparavel THEN preco_a END AS preco_a FROM f LEFT JOIN a USING (sk_item, unidade_medida) WHERE classe_abc = 'C')
SELECT categoria, documento, count(*) AS compras, count(preco_a) AS compras_substituiveis,
  coalesce(sum(valor_unitario * quantidade) FILTER (WHERE preco_a IS NOT NULL), 0.0) AS gasto_substituivel,
  coalesce(sum(preco_a * quantidade), 0.0) AS custo_substituto, count(*) = count(preco_a) AS dispensavel
FROM c JOIN dim_supplier USING (sk_fornecedor) GROUP BY categoria, documento"""

"""DuckDB SQL reference queries for the ``harvests`` jobs."""

from furrow.sources.tables_sql import DATED_PRODUCTION, PRODUCTION

USABLE_HARVESTS = f"""
SELECT * EXCLUDE (carregado_em), qtde_produzida_ton * 1000 / area_colhida_ha AS produtividade_kg_ha
FROM {DATED_PRODUCTION}
WHERE area_colhida_ha > 0 AND qtde_produzida_ton IS NOT NULL
"""

YIELDS = f"(SELECT id_municipio, id_cultura, ano, produtividade_kg_ha FROM ({USABLE_HARVESTS}))"

NAMED_PRODUCTION = f"""
SELECT id_municipio, id_cultura, nullif(ano, '') AS ano,
    area_plantada_ha, area_colhida_ha, qtde_produzida_ton, valor_producao_mil_reais,
    nullif(codigo_ibge, '') AS codigo_ibge, nullif(nome, '') AS nome, nullif(uf, '') AS uf
FROM {PRODUCTION} LEFT JOIN dim_municipio USING (id_municipio)
"""

TOP_YIELDS = f"""
WITH best AS (
    SELECT id_cultura, ano, id_municipio, nome, uf, max(produtividade_kg_ha) AS produtividade_kg_ha
    FROM {YIELDS} JOIN dim_municipio USING (id_municipio)
    GROUP BY ALL
)
SELECT id_cultura, ano,
    row_number() OVER (
        PARTITION BY id_cultura, ano ORDER BY produtividade_kg_ha DESC, id_municipio
    )::INTEGER AS place,
    id_municipio, nome, uf, produtividade_kg_ha
FROM best
QUALIFY place <= 5
"""

FIXED_LINE_SCORES = f"""
SELECT id_municipio, id_cultura, ano, area_plantada_ha, area_colhida_ha,
    0.9697 * area_plantada_ha + 0.667 AS prediction, area_colhida_ha - prediction AS residual
FROM {PRODUCTION}
"""

BASELINE_METRICS = f"""
WITH yields AS (SELECT *, ano = max(ano) OVER () AS is_newest FROM {YIELDS}),
forecasts AS (
    SELECT id_municipio, id_cultura, avg(produtividade_kg_ha) AS forecast
    FROM yields WHERE NOT is_newest GROUP BY ALL
),
scored AS (
    SELECT id_cultura, produtividade_kg_ha AS actual, produtividade_kg_ha - forecast AS miss
    FROM yields JOIN forecasts USING (id_municipio, id_cultura) WHERE is_newest
)
SELECT id_cultura, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual)
        WHEN rmse < 1e-9 THEN 1 ELSE 0 END AS r2
FROM scored GROUP BY id_cultura
"""

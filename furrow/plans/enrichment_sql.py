"""DuckDB SQL equivalents of the jobs in ``enrichment``."""

from furrow.sources.tables_sql import (
    DATED_NDVI,
    DATED_PRODUCTION,
    PRICES,
    PRODUCTION,
    ZONING,
)

RISK_MEANS = f"""
SELECT id_municipio, id_cultura, count(*) AS n_rows, count(risco_climatico) AS n_values,
    avg(risco_climatico) AS risco_zarc_medio
FROM {ZONING} GROUP BY ALL
"""

SUPPLIER_COUNTS = """
SELECT id_municipio, uf,
    (
        SELECT count(*) FROM fato_fertilizantes_estabelecimentos supplier
        WHERE supplier.id_municipio = place.id_municipio
    ) AS qtd_fertilizantes_mun,
    (
        SELECT count(*) FROM fato_fertilizantes_estabelecimentos supplier
        WHERE supplier.uf IS NOT DISTINCT FROM place.uf
    ) AS qtd_fertilizantes_uf
FROM dim_municipio place
"""

PRICE_LEVEL_MEANS = f"""
WITH prices AS {PRICES}
SELECT 'municipality' AS price_level, id_cultura, id_municipio, NULL::VARCHAR AS uf,
    count(valor_kg) AS n_quotes, avg(valor_kg) AS preco_medio
FROM prices WHERE id_municipio IS NOT NULL GROUP BY id_cultura, id_municipio
UNION ALL
SELECT 'state', id_cultura, NULL, uf, count(valor_kg), avg(valor_kg)
FROM prices GROUP BY id_cultura, uf
UNION ALL
SELECT 'national', id_cultura, NULL, NULL, count(valor_kg), avg(valor_kg)
FROM prices GROUP BY id_cultura
"""

FALLBACK_PRICES = f"""
WITH means AS (SELECT * FROM ({PRICE_LEVEL_MEANS}) WHERE preco_medio IS NOT NULL),
grown AS (
    SELECT DISTINCT id_municipio, id_cultura, uf
    FROM fato_producao_pam JOIN dim_municipio USING (id_municipio)
)
SELECT grown.id_municipio, grown.id_cultura,
    coalesce(town.preco_medio, state.preco_medio, nation.preco_medio) AS preco_medio_ano_anterior,
    coalesce(town.price_level, state.price_level, nation.price_level, 'none') AS price_level
FROM grown
LEFT JOIN means town
    ON town.id_cultura = grown.id_cultura AND town.id_municipio = grown.id_municipio
LEFT JOIN means state ON state.price_level = 'state'
    AND state.id_cultura = grown.id_cultura AND state.uf IS NOT DISTINCT FROM grown.uf
LEFT JOIN means nation ON nation.price_level = 'national' AND nation.id_cultura = grown.id_cultura
"""

IMPUTED_NDVI = f"""
SELECT id_municipio, id_cultura, ano,
    coalesce(seen.ndvi_max_safra, avg(seen.ndvi_max_safra) OVER ()) AS ndvi_max_safra,
    coalesce(seen.ndvi_mean_safra, avg(seen.ndvi_mean_safra) OVER ()) AS ndvi_mean_safra,
    seen.ndvi_max_safra IS NULL AS max_missing, seen.ndvi_mean_safra IS NULL AS mean_missing
FROM {DATED_PRODUCTION} LEFT JOIN {DATED_NDVI} seen USING (id_municipio, ano)
"""

IMPUTED_RISKS = f"""
WITH grown AS (
    SELECT id_municipio, id_cultura, risco_zarc_medio AS own,
        avg(risco_zarc_medio) OVER (PARTITION BY id_cultura) AS of_crop
    FROM {PRODUCTION} LEFT JOIN ({RISK_MEANS}) USING (id_municipio, id_cultura)
    WHERE area_colhida_ha > 0
)
SELECT id_municipio, id_cultura, count(*) AS n_rows,
    max(coalesce(own, of_crop)) AS risco_zarc_medio, count(own) = 0 AS risk_missing
FROM grown GROUP BY id_municipio, id_cultura
"""

"""DuckDB reference queries for the jobs in ``audits``."""

from furrow.plans.features_sql import FEATURES_WITH_AUDIT_COLUMNS
from furrow.plans.geography_sql import MUNICIPALITY_CLIMATES
from furrow.sources.tables import FACT_TABLES, FEATURE_SOURCES
from furrow.sources.tables_sql import DATED_NDVI, DATED_PRODUCTION

NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, column_name,
        (SELECT count(*) FROM {table.name}) AS n_rows, (count(*) OVER ())::INTEGER AS n_columns,
        n_missing, n_missing = (SELECT greatest(count(*), 1) FROM {table.name}) AS all_missing
    FROM (
        SELECT count(*) - count(
            if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
        ) FROM {table.name}
    ) UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
    """ for table in FEATURE_SOURCES)

_UNKNOWN_CROPS = (
    "count(*) FILTER (id_cultura NOT IN (SELECT id_cultura FROM dim_cultura))"
)

KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS n_rows,
        count(*) - count(id_municipio) AS n_null_municipality,
        count(id_municipio) FILTER (id_municipio NOT IN (SELECT id_municipio FROM dim_municipio))
            AS n_unregistered_municipality,
        count(DISTINCT id_municipio) AS n_municipalities,
        {_UNKNOWN_CROPS if "id_cultura" in table.columns else "NULL"} AS n_unregistered_crop,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table.name})) AS n_repeats
    FROM {table.name}
    """ for table in FACT_TABLES)

ROW_ATTRITION = f"""
WITH dated AS (SELECT * FROM {DATED_PRODUCTION} WHERE id_cultura IN (1, 2)),
registered AS (
    SELECT * FROM dated
    JOIN dim_cultura USING (id_cultura) JOIN ({MUNICIPALITY_CLIMATES}) USING (id_municipio)
),
multiplied AS (
    SELECT registered.* FROM registered LEFT JOIN {DATED_NDVI} USING (id_municipio, ano)
),
harvested AS (SELECT * FROM multiplied WHERE area_colhida_ha > 0),
yielding AS (SELECT * FROM harvested WHERE qtde_produzida_ton IS NOT NULL),
steps(step, step_name, n_rows) AS (
    SELECT 1, 'read', count(*) FROM fato_producao_pam
    UNION ALL SELECT 2, 'crop', count(*) FROM fato_producao_pam WHERE id_cultura IN (1, 2)
    UNION ALL SELECT 3, 'year', count(*) FROM dated
    UNION ALL SELECT 4, 'registered', count(*) FROM registered
    UNION ALL SELECT 5, 'ndvi', count(*) FROM multiplied
    UNION ALL SELECT 6, 'area', count(*) FROM harvested
    UNION ALL SELECT 7, 'yield', count(*) FROM yielding
    UNION ALL SELECT 8, 'station', count(id_estacao_proxima) FROM yielding
    UNION ALL SELECT 9, 'climate', count(temp_media_anual) FROM yielding
)
SELECT *, coalesce(n_rows - lag(n_rows) OVER (ORDER BY step), 0) AS n_change FROM steps
"""

IMPUTATION_AUDIT = f"""
SELECT regiao, cultura, count(*) AS n_rows,
    count(*) FILTER (max_missing) AS n_ndvi_max_filled,
    count(*) FILTER (mean_missing) AS n_ndvi_mean_filled,
    count(*) FILTER (risk_missing) AS n_risk_filled,
    count(*) FILTER (qtd_fertilizantes_mun = 0) AS n_no_establishment,
    count(*) FILTER (price_level = 'municipality') AS n_price_municipality,
    count(*) FILTER (price_level = 'state') AS n_price_state,
    count(*) FILTER (price_level = 'national') AS n_price_national,
    count(*) FILTER (price_level = 'none') AS n_price_none
FROM ({FEATURES_WITH_AUDIT_COLUMNS}) GROUP BY regiao, cultura
"""

"""DuckDB SQL equivalent of the feature table."""

from furrow.plans.enrichment_sql import FALLBACK_PRICES, RISK_MEANS, SUPPLIER_COUNTS
from furrow.plans.features import FEATURE_COLUMNS
from furrow.plans.geography_sql import LOCATIONS, MUNICIPALITY_CLIMATES
from furrow.sources.tables_sql import DATED_NDVI, DATED_PRODUCTION

FEATURES_WITH_AUDIT_COLUMNS = f"""
WITH joined AS (
    SELECT *, nome_padronizado AS cultura, risco_zarc_medio IS NULL AS risk_missing,
        ndvi_max_safra IS NULL AS max_missing, ndvi_mean_safra IS NULL AS mean_missing
    FROM {DATED_PRODUCTION}
    JOIN dim_cultura USING (id_cultura)
    JOIN ({LOCATIONS}) USING (id_municipio)
    JOIN ({MUNICIPALITY_CLIMATES}) USING (id_municipio)
    JOIN (SELECT * EXCLUDE (uf) FROM ({SUPPLIER_COUNTS})) USING (id_municipio)
    JOIN ({FALLBACK_PRICES}) USING (id_municipio, id_cultura)
    LEFT JOIN ({RISK_MEANS}) USING (id_municipio, id_cultura)
    LEFT JOIN (SELECT * EXCLUDE (carregado_em) FROM {DATED_NDVI}) USING (id_municipio, ano)
    WHERE id_cultura IN (1, 2)
),
with_vegetation AS (
    SELECT * REPLACE (
        coalesce(ndvi_max_safra, avg(ndvi_max_safra) OVER ()) AS ndvi_max_safra,
        coalesce(ndvi_mean_safra, avg(ndvi_mean_safra) OVER ()) AS ndvi_mean_safra
    ) FROM joined
),
with_risk AS (
    SELECT * REPLACE (
            coalesce(risco_zarc_medio, avg(risco_zarc_medio) OVER (PARTITION BY id_cultura))
            AS risco_zarc_medio
        ),
        qtde_produzida_ton * 1000 / area_colhida_ha AS produtividade_kg_ha
    FROM with_vegetation WHERE area_colhida_ha > 0
)
SELECT * FROM with_risk
WHERE produtividade_kg_ha IS NOT NULL
    AND precipitacao_anual_mm IS NOT NULL AND temp_media_anual IS NOT NULL
"""

FEATURES = f"SELECT {', '.join(FEATURE_COLUMNS)} FROM ({FEATURES_WITH_AUDIT_COLUMNS})"

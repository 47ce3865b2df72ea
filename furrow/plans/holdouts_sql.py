"""DuckDB SQL reference for the one-hot encoding in ``holdouts``. Random splits are not covered."""

from furrow.plans.geography_sql import REGIONS
from furrow.plans.harvests_sql import YIELDS

CROP_REGION_INDICATORS = f"""
WITH seasons AS (
    SELECT id_municipio, id_cultura, ano, nome_padronizado AS cultura, regiao,
        if(ano = max(ano) OVER (), 'new', 'train') AS split
    FROM {YIELDS} JOIN dim_cultura USING (id_cultura) JOIN {REGIONS} USING (id_municipio)
),
seen AS (
    SELECT list_sort(list(DISTINCT cultura)) AS crops, list_sort(list(DISTINCT regiao)) AS regions
    FROM seasons WHERE split = 'train'
)
SELECT seasons.*, CASE WHEN list_contains(crops, cultura) AND list_contains(regions, regiao) THEN
        [(name = cultura)::INTEGER FOR name IN crops[2:]]
        || [(name = regiao)::INTEGER FOR name IN regions[2:]]
    END AS indicators
FROM seasons, seen
"""

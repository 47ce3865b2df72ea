"""DuckDB reference queries for the jobs in ``bands``."""

from furrow.operators.quantiles_sql import quantile
from furrow.plans.harvests_sql import YIELDS

SEASONS = f"(SELECT *, ano = max(ano) OVER () AS is_new FROM {YIELDS})"


def _cuts(condition: str) -> str:
    return f"""(
        SELECT id_cultura, {quantile("produtividade_kg_ha", 0.333)} AS cut_low,
            {quantile("produtividade_kg_ha", 0.666)} AS cut_high
        FROM {SEASONS} WHERE {condition} GROUP BY id_cultura
    )"""


def band_expr(thresholds_alias: str) -> str:
    """Build the CASE expression for a row's band from the table joined as ``thresholds_alias``."""
    return f"""CASE
        WHEN produtividade_kg_ha <= {thresholds_alias}.cut_low THEN 'Baixo'
        WHEN produtividade_kg_ha <= {thresholds_alias}.cut_high THEN 'Médio'
        WHEN produtividade_kg_ha > {thresholds_alias}.cut_high THEN 'Alto' END"""


ALL_CUTS = _cuts("true")
PAST_CUTS = _cuts("NOT is_new")

BAND_SIZES = f"""
SELECT id_cultura, count(*) AS n, cut_low, cut_high,
    count(*) FILTER (band = 'Baixo') AS n_baixo, count(*) FILTER (band = 'Médio') AS n_medio,
    count(*) FILTER (band = 'Alto') AS n_alto
FROM (SELECT *, {band_expr("cuts")} AS band FROM {YIELDS} JOIN {ALL_CUTS} cuts USING (id_cultura))
GROUP BY ALL
"""

BANDED_YIELDS = f"""
SELECT yields.*, {band_expr("cuts")} AS classe_desempenho,
    (dense_rank() OVER (ORDER BY classe_desempenho) - 1)::INTEGER AS class_code
FROM {YIELDS} yields JOIN {ALL_CUTS} cuts USING (id_cultura)
"""

REFRESHED_BANDS = f"""
SELECT id_municipio, id_cultura, ano, produtividade_kg_ha,
    if(is_new, NULL, {band_expr("past")}) AS previous_class, {band_expr("cuts")} AS classe_desempenho,
    CASE WHEN is_new THEN 'inserted'
        WHEN previous_class != classe_desempenho THEN 'updated' ELSE 'unchanged' END AS action
FROM {SEASONS} JOIN {ALL_CUTS} cuts USING (id_cultura) LEFT JOIN {PAST_CUTS} past USING (id_cultura)
"""

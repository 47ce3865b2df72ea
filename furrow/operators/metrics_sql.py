"""Classification metrics in DuckDB SQL."""


def class_scores_sql(predictions_table: str, group_by: str) -> str:
    """Build a subquery of per-label precision, recall and F1 from ``actual`` and ``predicted``."""
    return f"""(
        SELECT *,
            if(n_predicted > 0, n_correct / n_predicted, 0) AS "precision",
            if(support > 0, n_correct / support, 0) AS recall,
            if(n_correct > 0, 2 * "precision" * recall / ("precision" + recall), 0) AS f1
        FROM (
            SELECT {group_by}, label,
                count(*) FILTER (actual = label) AS support,
                count(*) FILTER (predicted = label) AS n_predicted,
                count(*) FILTER (actual = predicted) AS n_correct
            FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS label FROM {predictions_table})
            GROUP BY ALL
        )
    )"""

"""An exact quantile as a DuckDB aggregate."""


def quantile(value_col: str, p: float) -> str:
    """Build the SQL aggregate for quantile ``p`` with linear interpolation.

    Unlike ``quantile_cont``, the result is exact when the two neighbouring values are equal.
    """
    position = f"({p} * (count({value_col}) - 1))"
    sorted_values = f"list_sort(list({value_col}) FILTER ({value_col} IS NOT NULL))"
    lower, upper = (
        f"{sorted_values}[{fn}({position})::BIGINT + 1]" for fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} % 1)::DOUBLE)"

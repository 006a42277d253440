"""Shared pieces of the reference SQL used by the tests (DuckDB dialect)."""


def mean_sql(column: str) -> str:
    """Mean of a positive money column rounded half up to 6 decimals, computed exactly in
    integer millionths (DuckDB's own ``avg`` of a decimal is a double)."""
    cents = f"CAST({column} * 100 AS HUGEINT)"
    n = f"COUNT({column})"
    return (f"CAST(CAST((SUM({cents}) * 20000 + {n}) // (2 * {n}) AS DECIMAL(20,0)) * 0.000001 "
            f"AS DECIMAL(14,6))")

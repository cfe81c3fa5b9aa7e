"""SQL text fragments shared by the DuckDB statements that state what queries return.

They mirror the exact integer rounding of :mod:`tillroll.functions.numeric`.
"""

from __future__ import annotations


def round_ratio_sql(num: str, den: str, scale: int = 2, dtype: str = "DECIMAL(38,2)") -> str:
    """``num / den`` rounded half away from zero, exactly, as DuckDB SQL; NULL for a zero denominator."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    f = 10**scale
    q = f"((2 * {f} * abs({n}) + abs({d})) // (2 * nullif(abs({d}), 0)))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST(1 AS DECIMAL(1,0))" if scale == 0 else f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale + 1},{scale}))"
    return f"(CASE WHEN {d} <> 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} AS {dtype}) END)"


def truncated_percent_sql(part: str, whole: str) -> str:
    """``100 * part / whole`` truncated toward zero, as DuckDB SQL."""
    n = f"(CAST(({part}) AS HUGEINT) * 100)"
    d = f"CAST(({whole}) AS HUGEINT)"
    q = f"(abs({n}) // nullif(abs({d}), 0))"
    return f"(CASE WHEN {d} <> 0 THEN CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END AS BIGINT) END)"


def missing_sql(c: str) -> str:
    """NULL when the text is NULL, blank, or 'null' in any case."""
    return f"(CASE WHEN {c} IS NULL OR lower(trim({c})) IN ('', 'null') THEN NULL ELSE {c} END)"


MENU_SQL = "menu(product_id, product_name, price) AS (VALUES (1, 'sushi', 10), (2, 'curry', 15), (3, 'ramen', 12))"
PLANS_SQL = (
    "plans(plan_id, plan_name, price) AS (VALUES (0, 'trial', CAST(0.00 AS DECIMAL(5,2))), "
    "(1, 'basic monthly', CAST(9.90 AS DECIMAL(5,2))), (2, 'pro monthly', CAST(19.90 AS DECIMAL(5,2))), "
    "(3, 'pro annual', CAST(199.00 AS DECIMAL(5,2))), (4, 'churn', CAST(NULL AS DECIMAL(5,2))))"
)
REGIONS_SQL = "regions(region_id, region_name) AS (VALUES (1, 'Australia'), (2, 'America'), (3, 'Africa'), (4, 'Asia'), (5, 'Europe'))"

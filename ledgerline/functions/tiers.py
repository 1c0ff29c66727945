"""Customer tier lookup as column expressions and as a user rule."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import CUSTOMER_TIERS, DEFAULT_CATEGORY

# Above this many entries a mapping is applied as a literal map column instead
# of a CASE chain; both stay inside generated code.
_CASE_LIMIT = 16


def _check_mapping(mapping: Mapping[str, str]) -> None:
    for key, value in mapping.items():
        if key is None or value is None:
            raise ValueError("tier mapping keys and values must not be null")


def category_column(
    key: str | Column,
    mapping: Mapping[str, str] = CUSTOMER_TIERS,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Tier of a key: exact, case-sensitive lookup with a default for anything else.

    A null key gets the default.  The mapping is a literal in the plan, so the
    lookup is a map-side expression with no join and no Python worker.
    """
    _check_mapping(mapping)
    col = F.col(key) if isinstance(key, str) else key
    if not mapping:
        return F.lit(default)
    if len(mapping) <= _CASE_LIMIT:
        expr = None
        for k, v in mapping.items():
            expr = F.when(col == F.lit(k), F.lit(v)) if expr is None else expr.when(col == F.lit(k), F.lit(v))
        return expr.otherwise(F.lit(default))
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(default))


def tier_rule(customer_id: str | None, mapping: Mapping[str, str]) -> str:
    """The job's tier rule for one id: mapping value or the default."""
    return mapping.get(customer_id, DEFAULT_CATEGORY)


def rule_udf(
    spark: SparkSession,
    rule: Callable[[object, Mapping], object],
    mapping: Mapping,
    return_type: str = "string",
):
    """Wrap a per-value rule over a mapping shared with every worker.

    The mapping is sent once per executor as a broadcast variable; values move
    to Python in Arrow batches, and the rule runs on each value of a batch, null
    included.
    """
    shared = spark.sparkContext.broadcast(dict(mapping))

    @F.pandas_udf(return_type)
    def apply_rule(values: pd.Series) -> pd.Series:
        table = shared.value
        return pd.Series([rule(None if pd.isna(v) else v, table) for v in values], dtype=object)

    return apply_rule


def categorize_with_rule(
    df: DataFrame,
    rule: Callable[[object, Mapping], object] = tier_rule,
    mapping: Mapping[str, str] = CUSTOMER_TIERS,
    key: str = "customer_id",
    output: str = "customer_category",
) -> DataFrame:
    """Add ``output`` computed by a user rule over a shared mapping."""
    fn = rule_udf(df.sparkSession, rule, mapping)
    return df.withColumn(output, fn(F.col(key)))

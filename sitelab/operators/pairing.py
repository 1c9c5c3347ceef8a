"""Primary and lab-duplicate pairing for radiochemistry validation.

A sample family is a primary with its duplicates (``parent_sample_code``, else
the sample's own code).  Per family, exact sample time and analyte, each value
is taken by its own conditional ``max``, so one partial and one final
aggregate do the work; the group key is fine-grained, so no group is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelab.functions.numbers import text_to_number

STAT_THRESHOLD = 1.96


def family_code() -> Column:
    """The sample family: the parent's code for duplicates, else the sample's own code."""
    return F.coalesce(F.col("parent_sample_code"), F.col("sys_sample_code"))


def display_code() -> Column:
    """The name a report shows for a sample: its sample name, else its code."""
    return F.coalesce(F.col("sample_name"), F.col("sys_sample_code"))


def pair_primary_duplicate(rows: DataFrame, keys: list[str], value: str = "result_numeric",
                           extra: dict[str, Column] | None = None) -> DataFrame:
    """Per ``keys``: value and TPU of the primary and of its lab duplicate.

    ``rows`` hold ``sample_type_code``, ``result_error_delta`` and ``value``.
    TPUs are compared as text.  Groups without a duplicate TPU are dropped.
    """
    is_n = F.col("sample_type_code") == "N"
    is_lr = F.col("sample_type_code") == "LR"
    aggs = [
        F.max(F.when(is_n, F.col(value))).alias("primary_value"),
        F.max(F.when(is_n, F.col("result_error_delta"))).alias("primary_tpu"),
        F.max(F.when(is_lr, F.col(value))).alias("dup_value"),
        F.max(F.when(is_lr, F.col("result_error_delta"))).alias("dup_tpu"),
    ]
    for name, expr in (extra or {}).items():
        aggs.append(F.max(F.when(is_n, expr)).alias(name))
    return rows.groupBy(*keys).agg(*aggs).where(F.col("dup_tpu").isNotNull())


def uncertainty_columns(pairs: DataFrame, value: str = "primary_value", tpu_p: str = "primary_tpu",
                        tpu_d: str = "dup_tpu", threshold: float = STAT_THRESHOLD,
                        numerator: str = "primary") -> DataFrame:
    """Add ``sum_sq``, ``root`` and ``stat`` (2 decimals, half up) and ``flag``.

    ``stat`` divides the primary value by the unrounded root of the summed
    squared uncertainties; a NULL input or a zero root leaves it NULL and the
    flag ``--``.  With ``numerator="difference"`` it divides the primary value
    less the duplicate's (``dup_value``) and so measures their agreement.
    """
    if numerator not in ("primary", "difference"):
        raise ValueError(f"unknown numerator {numerator!r}; expected primary or difference")
    top = F.col(value) - F.col("dup_value") if numerator == "difference" else F.col(value)
    p, d = text_to_number(tpu_p), text_to_number(tpu_d)
    sum_sq = p * p + d * d
    root = F.sqrt(sum_sq)
    stat = F.try_divide(top, F.when(root != 0, root))
    return (
        pairs.withColumn("sum_sq", sum_sq)
        .withColumn("_stat", stat)
        .withColumn("root", root.try_cast("decimal(10,2)"))
        .withColumn("stat", F.col("_stat").try_cast("decimal(10,2)"))
        .withColumn("flag", F.when(F.abs(F.col("_stat")) > F.lit(threshold), F.lit("J")).otherwise(F.lit("--")))
        .drop("_stat")
    )

"""Result transforms: limit substitution, unit conversion and precision.

Each adds columns to a whole result table with built-in expressions; the
conversion factors are a small parameter list turned into a ``CASE``
expression, so no join or Python code is involved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelab.functions.codes import one_code
from sitelab.functions.numbers import round_to_figures, significant_figures, text_to_number

# Generic unit factors (from unit, to unit, factor); equal units need none.
GENERIC_FACTORS: tuple[tuple[str, str, float], ...] = (
    ("mg/l", "ug/l", 1000.0),
    ("ug/l", "mg/l", 0.001),
    ("mg/kg", "ug/kg", 1000.0),
    ("ug/kg", "mg/kg", 0.001),
)

LIMIT_COLUMNS = {
    "RL": "reporting_detection_limit",
    "MDL": "method_detection_limit",
    "PQL": "quantitation_limit",
}


def limit_type_code(limit_type: str | None) -> str:
    code = one_code(limit_type) or "RL"
    if code not in LIMIT_COLUMNS:
        raise ValueError(f"unknown limit type {limit_type!r}; expected RL, MDL or PQL")
    return code


def substituted_value(limit_type: str | None = "RL") -> Column:
    """The number to report for a normalised result row.

    Detect: ``result_numeric``.  Non-detect: the chosen limit as a number,
    falling back to the result text for RL and MDL (PQL has no fallback).
    A NULL or unknown detect flag gives NULL.
    """
    code = limit_type_code(limit_type)
    limit = text_to_number(LIMIT_COLUMNS[code])
    if code != "PQL":
        limit = F.coalesce(limit, text_to_number("result_text"))
    flag = F.col("detect_flag")
    return F.when(flag == "Y", F.col("result_numeric")).when(flag == "N", limit)


def value_text(limit_type: str | None = "RL") -> Column:
    """The text that a reported number comes from: a detect's result text, a non-detect's limit, else (RL, MDL) its text."""
    code = limit_type_code(limit_type)
    limit = F.col(LIMIT_COLUMNS[code])
    if code != "PQL":
        limit = F.coalesce(limit, F.col("result_text"))
    return F.when(F.col("detect_flag") == "Y", F.col("result_text")).otherwise(limit)


def number_text(limit_type: str | None = "RL") -> Column:
    """The text whose number is reported: as ``value_text``, but a non-detect's limit only if it is a plain number."""
    code = limit_type_code(limit_type)
    limit = F.col(LIMIT_COLUMNS[code])
    if code != "PQL":
        limit = F.when(text_to_number(LIMIT_COLUMNS[code]).isNotNull(), limit).otherwise(F.col("result_text"))
    return F.when(F.col("detect_flag") == "Y", F.col("result_text")).otherwise(limit)


def unit_key(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def unit_factor(from_unit: str | Column, to_unit: str | Column, cas_rn: str | Column | None = None,
                factors: Iterable[tuple] = GENERIC_FACTORS) -> Column:
    """The factor converting ``from_unit`` into ``to_unit``, NULL when none applies.

    ``factors`` holds ``(from, to, factor)`` or ``(from, to, analyte, factor)``
    entries, where ``analyte`` is compared case-blind with the ``cas_rn``
    argument (a CAS number or chemical-name column); an analyte's own factor
    beats a generic one and equal units (case-blind) have factor 1.
    """
    f, t = unit_key(from_unit), unit_key(to_unit)
    specific, generic = [], []
    for entry in factors:
        if len(entry) == 4 and entry[2] is not None:
            specific.append(entry)
        else:
            generic.append((entry[0], entry[1], entry[-1]))
    expr = None

    def add(cond: Column, value: float) -> None:
        nonlocal expr
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))

    if cas_rn is not None:
        cas = F.col(cas_rn) if isinstance(cas_rn, str) else cas_rn
        for fu, tu, code, factor in specific:
            add((f == fu.strip().lower()) & (t == tu.strip().lower()) & (F.upper(F.rtrim(cas)) == one_code(code)),
                factor)
    add(f == t, 1.0)
    for fu, tu, factor in generic:
        add((f == fu.strip().lower()) & (t == tu.strip().lower()), factor)
    return expr


def precision_columns(df: DataFrame, value: str = "result_numeric", text: str = "result_text") -> DataFrame:
    """Add ``figures`` (significant figures of the text) and ``rounded``.

    Rows without a plain-number text keep their value unrounded.
    """
    figures = significant_figures(text)
    return (
        df.withColumn("figures", figures)
        .withColumn("rounded", F.when(F.col("figures").isNotNull(),
                                      round_to_figures(value, F.col("figures"))).otherwise(F.col(value)))
    )

"""Hand-made cases for the text rules: coordinate cuts, significant figures,
thousands separators, labels, qualifiers and the uncertainty statistic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sitelab.functions.labels import reporting_qualifier, template_label
from sitelab.functions.numbers import (
    decimal_text,
    group_thousands,
    round_to_figures,
    significant_figures,
    text_to_number,
)
from sitelab.operators.pairing import uncertainty_columns


def test_significant_figures(spark):
    texts = ["1.5000", "100", "100.0", "0.00", "-0.0120", "+7", "1.2E3", "<5", None, " 0.50 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(significant_figures("t")).collect()]
    assert got == [5, 1, 4, 1, 3, 1, None, None, None, 2]


def test_round_to_figures_decides_ties_in_decimal(spark):
    rows = [(0.0125, 2), (1.005, 3), (2.675, 3), (0.015, 1), (125.0, 2), (-2.5, 1), (9.96, 2), (1234567.0, 3),
            (0.0, 3), (None, 2), (3.14159, None)]
    df = spark.createDataFrame(rows, "v double, n int")
    got = [r[0] for r in df.select(round_to_figures("v", "n")).collect()]
    assert got == [0.013, 1.01, 2.68, 0.02, 130.0, -3.0, 10.0, 1230000.0, 0.0, None, 3.14159]


def test_group_thousands(spark):
    texts = ["1234.50", "-1000", "999", "1234567", "<5", "1.5E3", "ND", None, " 12345 ", "0001000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(group_thousands("t")).collect()]
    assert got == ["1,234.50", "-1,000", "999", "1,234,567", "<5", "1.5E3", "ND", None, "12,345", "0,001,000"]


def test_text_to_number_accepts_only_plain_decimals(spark):
    texts = ["5", "-5.25", "+1.0", " 2 ", "1.5d", "NaN", "1e3", "<5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_number("t")).collect()]
    assert got == [5.0, -5.25, 1.0, 2.0, None, None, None, None, None, None]


def test_decimal_text(spark):
    df = spark.createDataFrame([(1.5,), (100.0,), (0.1234567,), (1e-7,), (-2.25,), (None,)], "v double")
    got = [r[0] for r in df.select(decimal_text("v")).collect()]
    assert got == ["1.5", "100", "0.123457", "0", "-2.25", None]


def test_reporting_qualifier_examples(spark):
    cols = "interpreted_qualifiers string, validator_qualifiers string, detect_flag string, " \
           "validated_yn string, lab_qualifiers string"
    rows = [("J,B", "R", "Y", "Y", None),   # interpreted wins, cut at the comma
            (None, "R", "Y", "Y", None),    # validator only
            (None, None, "N", "Y", None),   # non-detect
            (None, None, "Y", "N", "BJ"),   # unvalidated with a lab J
            (None, None, "Y", "Y", "BJ"),   # validated detect: nothing
            (",J", None, "Y", "Y", None)]   # empty first part is still the interpreted one
    df = spark.createDataFrame(rows, cols)
    assert [r[0] for r in df.select(reporting_qualifier()).collect()] == ["J", "R", "U", "J", "", ""]


def test_template_labels(spark):
    rows = [(5.0, "U", "N", "N"), (5.25, "J", "Y", "Y"), (2.0, "", "Y", "N"), (None, "U", "N", "Y")]
    df = spark.createDataFrame(rows, "v double, q string, d string, val string")
    lt = df.select(template_label("< # Q", "v", "q", "d", "val", show_val=True)).collect()
    plain = df.select(template_label("# Q", "v", "q", "d")).collect()
    assert [r[0] for r in lt] == ["< 5 U[nv]", "5.25 J", "2 [nv]", None]
    assert [r[0] for r in plain] == ["5 U", "5.25 J", "2 ", None]


def test_uncertainty_flag_examples(spark):
    rows = [(10.0, "3", "4"), (9.0, "3", "4"), (1.0, "0", "0"), (5.0, "x", "4"), (-10.0, "3.0", " 4 ")]
    pairs = spark.createDataFrame(rows, "primary_value double, primary_tpu string, dup_tpu string")
    got = [(r.sum_sq, r.root, r.stat, r.flag) for r in uncertainty_columns(pairs).collect()]
    assert got == [(25.0, Decimal("5.00"), Decimal("2.00"), "J"), (25.0, Decimal("5.00"), Decimal("1.80"), "--"),
                   (0.0, Decimal("0.00"), None, "--"), (None, None, None, "--"),
                   (25.0, Decimal("5.00"), Decimal("-2.00"), "J")]


def test_no_python_function_in_text_rules(spark, capsys):
    df = spark.createDataFrame([("1234.5", 2)], "t string, n int").select(
        group_thousands("t"), round_to_figures(F.lit(0.0125), "n"), significant_figures("t"))
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan

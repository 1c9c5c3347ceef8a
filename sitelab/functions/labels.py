"""Result labels: the qualifier to print and user label templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelab.functions.numbers import decimal_text


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def reporting_qualifier(with_lab_j: bool = True) -> Column:
    """The single qualifier printed with a result.

    First that applies: the interpreted qualifier up to its first comma; the
    validator's qualifier; ``U`` for a non-detect; ``J`` for an unvalidated
    result whose lab qualifier contains J (when ``with_lab_j``); else ''.
    Expects normalised qualifier and flag columns.
    """
    interp = F.col("interpreted_qualifiers")
    parts = [
        F.when(interp.isNotNull(), F.substring_index(interp, ",", 1)),
        F.col("validator_qualifiers"),
        F.when(F.col("detect_flag") == "N", F.lit("U")),
    ]
    if with_lab_j:
        lab_j = (F.col("validated_yn") == "N") & F.contains(F.col("lab_qualifiers"), F.lit("J"))
        parts.append(F.when(lab_j, F.lit("J")))
    parts.append(F.lit(""))
    return F.coalesce(*parts)


def template_label(template: str | None, value: str | Column, qualifier: str | Column,
                   detect_flag: str | Column, validated_yn: str | Column | None = None,
                   show_val: bool = False) -> Column:
    """Fill a label template for each row; without a template, ``# Q``.

    ``#`` becomes the value as plain decimal text (NULL value gives a NULL
    label), ``Q`` the qualifier, and ``<`` is kept only for non-detects; for
    other rows it is removed together with one following blank.  Any other
    character stays.  With ``show_val`` the text ``[nv]`` is appended to
    unvalidated results.
    """
    template = "# Q" if template is None else template
    non_detect = _c(detect_flag) == "N"
    pieces: list[Column] = []
    i = 0
    while i < len(template):
        ch = template[i]
        if ch == "#":
            pieces.append(decimal_text(value))
        elif ch == "Q":
            pieces.append(F.coalesce(_c(qualifier), F.lit("")))
        elif ch == "<":
            follow = " " if template[i + 1:i + 2] == " " else ""
            pieces.append(F.when(non_detect, F.lit("<" + follow)).otherwise(F.lit("")))
            i += len(follow)
        else:
            pieces.append(F.lit(ch))
        i += 1
    label = F.concat(*pieces) if pieces else F.lit("")
    if "#" in template:
        label = F.when(_c(value).isNotNull(), label)
    if show_val and validated_yn is not None:
        label = F.concat(label, F.when(_c(validated_yn) == "N", F.lit("[nv]")).otherwise(F.lit("")))
    return label

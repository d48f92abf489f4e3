"""Text helpers built from Spark's own string expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator placed between captured groups. Texts that hold it have their groups extracted one by one.
_SEP = "\u0001"


def decode_utf8(raw: Column) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def _rewritten_parts(text: Column, pattern: str, n_groups: int, anchored: bool) -> Column:
    prefix = "(?s)^" if anchored else "(?s)^.*?"
    whole = prefix + "(?:" + pattern + ").*$"
    rewrite = _SEP + _SEP.join(f"${i}" for i in range(1, n_groups + 1))
    one_by_one = F.when(
        text.rlike(whole), F.array(F.lit(""), *[F.regexp_extract(text, whole, i) for i in range(1, n_groups + 1)])
    ).otherwise(F.array(text))
    return F.when(text.contains(_SEP), one_by_one).otherwise(F.split(F.regexp_replace(text, F.lit(whole), F.lit(rewrite)), _SEP))


def _groups_of(parts: Column, n_groups: int) -> Column:
    matched = (F.size(parts) == n_groups + 1) & (F.get(parts, 0) == "")
    return F.when(matched, F.slice(parts, 2, n_groups))


def regex_groups(text: Column, pattern: str, n_groups: int, anchored: bool = False) -> Column:
    """All ``n_groups`` capture groups of the first match of ``pattern``, in one regex pass.

    Returns an array of ``n_groups`` strings (unmatched optional groups give ``''``), or
    null when the pattern does not match. ``anchored`` requires the match at the start.
    Spark's ``regexp_extract`` runs the expression once per group; rewriting the whole
    text to the joined groups runs it once. Prefer :func:`with_regex_groups` when the
    groups feed several columns, so the regex is not repeated in generated code.
    """
    return _groups_of(_rewritten_parts(text, pattern, n_groups, anchored), n_groups)


def evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr`` through a one-element generator, so it is computed once per row.

    Predicates on a generator's output are never pushed below it, so later filters read the
    stored value instead of repeating an expensive expression (a regex, a split) in the
    scan's filter.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))


def with_regex_groups(
    df: DataFrame, name: str, text: Column, pattern: str, n_groups: int, anchored: bool = False
) -> DataFrame:
    """Add column ``name`` holding :func:`regex_groups`, evaluated once per row.

    The rewritten text is produced by a one-element generator. Conditions on its output
    cannot be pushed below a generator, so filters on the groups (accepted lines, status
    ranges) never copy the regex into the scan's filter, and the regex runs exactly once
    per row however many columns and predicates read the groups.
    """
    raw = f"_{name}_parts"
    staged = evaluated_once(df, raw, _rewritten_parts(text, pattern, n_groups, anchored))
    return staged.withColumn(name, _groups_of(F.col(raw), n_groups)).drop(raw)


def nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def shortest_decimal(x: Column) -> Column:
    """A double as its shortest round-trip decimal text, in the common plain/scientific layout.

    Spark prints doubles the Java way (``5.0E-4``, ``1.2E7``); this rewrites them to the
    layout most tools print: plain digits for decimal exponents from -4 to 15
    (``0.0005``, ``12000000.0``) and ``d.ddde-05`` / ``de+16`` outside that range.
    """
    s = x.cast("string")
    sci = s.rlike("E")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mant = F.regexp_extract(s, "^-?([0-9.]+)E", 1)
    e = F.regexp_extract(s, "E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, "\\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    int_part = F.rpad(digits, F.greatest(e + 1, F.lit(1)), "0")
    frac = F.when(n > e + 1, F.substring(digits, e + 2, 400)).otherwise(F.lit("0"))
    plain_big = F.concat(sign, F.substring(int_part, 1, e + 1), F.lit("."), frac)
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    exp_text = F.concat(
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(e).cast("string"), 2, "0")
    )
    mant_text = F.when(n > 1, F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 400))).otherwise(digits)
    scientific = F.concat(sign, mant_text, F.lit("e"), exp_text)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(~sci, s)
        .when((e >= 16) | (e < -4), scientific)
        .when(e >= 0, plain_big)
        .otherwise(plain_small)
    )

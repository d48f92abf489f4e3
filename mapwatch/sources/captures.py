"""Captured report sources: sectioned CDN traffic reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Volume units and their size in GiB; any other unit is unknown.
VOLUME_UNITS_GIB = {"B": 1.0 / 1024 ** 3, "KB": 1.0 / 1024 ** 2, "MB": 1.0 / 1024, "GB": 1.0, "TB": 1024.0}


def volume_to_gib(text: Column) -> Column:
    """'<number> <unit>' in GiB; null for an unknown unit or an unreadable number."""
    parts = F.split(F.trim(text), "\\s+")
    number = F.get(parts, 0).try_cast("double")
    unit = F.upper(F.get(parts, 1))
    factor = F.try_element_at(
        F.create_map(*[x for k, v in VOLUME_UNITS_GIB.items() for x in (F.lit(k), F.lit(v))]), unit
    )
    return F.when(F.size(parts) == 2, number * factor)


def read_cdn_reports(captures: DataFrame) -> DataFrame:
    """Rows of sectioned CDN reports, typed, with volume in GiB.

    Column names come from the line before '# COLUMN_DEFINITION_END' (quotes removed);
    data rows lie between '# ROW_DATA_START' and '# ROW_DATA_END'.
    """
    lines = F.transform(F.split(F.col("body").cast("string"), "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    docs = captures.filter((F.col("kind") == "cdn_report") & F.col("body").isNotNull()).select(
        "capture_id", lines.alias("lines")
    )
    col_end = F.array_position(F.col("lines"), F.lit("# COLUMN_DEFINITION_END"))
    start = F.array_position(F.col("lines"), F.lit("# ROW_DATA_START"))
    end = F.array_position(F.col("lines"), F.lit("# ROW_DATA_END"))
    header = F.when(col_end > 1, F.get(F.col("lines"), (col_end - 2).cast("int")))
    names = F.transform(F.split(header, ","), lambda n: F.trim(F.regexp_replace(n, '"', "")))
    stop = F.when(end > start, end).otherwise(F.size("lines") + 1)
    rows = F.when(start > 0, F.slice(F.col("lines"), (start + 1).cast("int"), (stop - start - 1).cast("int")))
    parsed = docs.select("capture_id", names.alias("names"), F.posexplode(F.filter(rows, lambda r: r != "")).alias("_i", "row"))
    fields = F.split(F.col("row"), ",")

    def field(name: str) -> Column:
        pos = F.array_position(F.col("names"), F.lit(name))
        return F.when(pos > 0, F.get(fields, (pos - 1).cast("int")))

    return parsed.select(
        "capture_id",
        (F.col("_i") + 1).cast("int").alias("row_no"),
        F.trim(field("Time")).try_cast("timestamp").alias("time"),
        F.trim(field("Hostname")).alias("hostname"),
        F.trim(field("Hits")).try_cast("bigint").alias("hits"),
        volume_to_gib(field("Volume")).alias("volume_gib"),
    )

"""Access-log sources: raw fragments, de-duplicated lines, and the two line parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapwatch.functions.status import request_error
from mapwatch.functions.text import decode_utf8, evaluated_once, with_regex_groups

LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# Methods the strict grammar accepts, case-sensitive.
METHODS = ("GET", "DELETE", "HEAD", "OPTIONS", "POST", "PROPFIND", "PUT")

# The strict access-log grammar, anchored at the start of the line:
# <client> - - [dd/Mon/yyyy:HH:mm:ss <zone>] "<method> <path> HTTP/1.1" <status> <bytes> "<referer>" "<agent>" "-"
# Path, referer and agent are the shortest texts that let the rest match. Without blanks or quotes
# inside, that is all up to the next one, which is tried first because it is found much faster.
STRICT_PATTERN = (
    '([^ ]*+) - - \\[([0-9]{2}/[A-Za-z0-9_]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) .{5}\\] "('
    + "|".join(METHODS)
    + ') ([^ "]*+(?= HTTP)|.*?) HTTP/1\\.1" ([0-9]++) ([0-9]++) "([^"]*+|.*?)" "([^"]*+|.*?)" "-"'
)

ACCESS_LINE_SCHEMA = T.StructType([
    T.StructField("fragment", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.BinaryType(), False),
])


def read_access_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Plain or gzipped log fragments as ``(fragment, line_no, line)``.

    The fragment is the file name; ``line_no`` counts from 1; ``line`` keeps the raw bytes
    without the line end. A large plain file is read by many tasks; a gzipped one, which
    cannot be split, by one task that streams it.

    A first pass counts the lines of each piece of a file. A line's number is then the count
    of all pieces before its own plus its place there, so no text is sorted or shuffled.
    """
    pieces = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("fragment"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("row"),
    )
    counts = pieces.groupBy("file", "piece").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file", "piece", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(starts, ["file", "piece"])
    bare = F.when(F.endswith("line", F.lit(b"\r")), F.substring("line", F.lit(1), F.length("line") - 1)).otherwise(F.col("line"))
    return numbered.select("fragment", (F.col("before") + F.col("row") - F.col("first") + 1).cast("int").alias("line_no"), bare.alias("line"))


def distinct_lines(rows: DataFrame, columns: list[str] | None = None, together: int = 1) -> DataFrame:
    """Each ``(fragment, line_no)`` once: a re-delivered fragment adds nothing.

    Rows with equal ``(fragment, line_no)`` are identical copies, so ``distinct`` over the
    key and the wanted columns removes exactly the copies. Because callers parse and project
    first, the shuffle that finds copies carries only the typed columns a query reads, never
    raw text. Rows are gathered before they are compared: a split of a large file holds far more
    rows than a shuffle partition, and hardly any copies that comparing them there would remove.

    Each run of ``together`` line numbers of a fragment is gathered in one task. Neighbouring lines
    are of about the same time, so sums by period and key shrink them before the next shuffle.
    """
    if columns is not None:
        keep = ["fragment", "line_no"] + [c for c in columns if c not in ("fragment", "line_no")]
        rows = rows.select(*keep)
    if together == 1:
        return rows.repartition("fragment", "line_no").distinct()
    runs = rows.withColumn("_run", F.floor(F.col("line_no") / together))
    return runs.repartition("fragment", "_run").distinct().drop("_run")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The rows of :func:`parse_access_log` before copies are removed."""
    staged = lines.select("fragment", "line_no", decode_utf8(F.col("line")).alias("_text"))
    staged = with_regex_groups(staged, "_g", F.col("_text"), STRICT_PATTERN, 8, anchored=True)
    ts = F.try_to_timestamp(F.col("_g")[1], F.lit(LOG_TIME_FORMAT))
    status = F.col("_g")[4].try_cast("int")
    nbytes = F.col("_g")[5].try_cast("bigint")
    staged = staged.withColumn(
        "accepted", F.col("_g").isNotNull() & ts.isNotNull() & status.isNotNull() & nbytes.isNotNull()
    )

    def keep(c: Column) -> Column:
        return F.when(F.col("accepted"), c)

    return staged.select(
        "fragment",
        "line_no",
        "accepted",
        keep(ts).alias("ts"),
        keep(F.col("_g")[0]).alias("ip"),
        keep(F.col("_g")[2]).alias("method"),
        keep(F.col("_g")[3]).alias("path"),
        keep(status).alias("status"),
        keep(nbytes).alias("nbytes"),
        keep(F.col("_g")[6]).alias("referer"),
        keep(F.col("_g")[7]).alias("user_agent"),
        keep(request_error(status)).alias("errors"),
        F.when(~F.col("accepted"), F.col("_text")).alias("raw_text"),
    )


REQUEST_COLUMNS = ["ts", "ip", "method", "path", "status", "nbytes", "referer", "user_agent", "errors"]


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Strict parse of access lines into requests and rejects (``accepted`` false).

    Accepted rows carry the typed request; rejects carry only ``raw_text``.
    Accepted plus rejected rows equal the distinct ``(fragment, line_no)`` pairs.
    """
    return distinct_lines(parsed_lines(lines))


def accepted_requests(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The accepted requests of :func:`parse_access_log`, with ``columns`` (default all) besides the key."""
    parsed = parsed_lines(lines).filter("accepted")
    return distinct_lines(parsed, columns or REQUEST_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Only the lines the strict grammar rejects."""
    return distinct_lines(parsed_lines(lines).filter(~F.col("accepted")), ["raw_text"])


def parse_combined_log(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lenient parse by whitespace fields, as the awk tools read lines.

    Any method or protocol is kept; bytes that are ``-`` or not a number count as 0.
    Lines with fewer than 10 fields or an unreadable field-4 time are left out.
    """
    text = F.trim(decode_utf8(F.col("line")))
    staged = evaluated_once(lines.select("fragment", "line_no", "line"), "f", F.split(text, " +")).drop("line")
    f = F.col("f")

    def field(i: int) -> Column:
        return F.get(f, i - 1)

    ts = F.when(field(4).startswith("["),
                F.try_to_timestamp(F.substring(field(4), 2, 1 << 20), F.lit(LOG_TIME_FORMAT)))
    out = staged.select(
        "fragment",
        "line_no",
        ts.alias("ts"),
        field(1).alias("ip"),
        F.regexp_replace(field(6), '^"', "").alias("method"),
        field(7).alias("url"),
        field(9).alias("status_text"),
        field(9).try_cast("int").alias("status"),
        F.coalesce(field(10).try_cast("bigint"), F.lit(0).cast("bigint")).alias("nbytes"),
        F.regexp_replace(field(11), '^"|"$', "").alias("referer"),
        F.regexp_replace(field(12), '^"', "").alias("agent_word"),
        F.size(f).alias("_n"),
    )
    return distinct_lines(out.filter((F.col("_n") >= 10) & F.col("ts").isNotNull()).drop("_n"), columns)

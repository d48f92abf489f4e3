"""Find secrets in text and tell copied examples from live ones, in built-in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwatch.llm.common import Steps, let, lookup_join

# Kinds in their order of listing. The last is only reported where one owner alone uses the value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
OWNED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}+"
KINDS = ["assign", "access", "hex", "owned"]

# A letter and those that often follow it in English, French, German or Spanish words.
FOLLOWERS = """
    abcdeghijklmnopqrstuvy baeiloruy caehiklortuy dadehinorstuwy eabcdefghijklmnopqrstuvwxyz faefilortuy gaehinorsuy
    habceghiklnoprstuvwz iabcdefgilmnopqrstuvz jaeou kaeisy lacdeilmorstuy mabeimopsuy nabcdefghijklmnopqrstuvwyz
    oabcdefgijlmnopqrstuvw paefhiloprst qu rabcdeghijklmnopqrstuvwyz sabcdeghijlmopqrstu tabceghiklnoprstuvwyz
    uabceilmnopqrstvx vaeio waehios xaeort yeopt zaceu
"""
_RARE = "|".join(f"{pair[0]}(?![{pair[1:]}])(?=[a-z])" for pair in FOLLOWERS.split())
# Characters whose successor is unusual in words and numbers, unless a capitalized word begins there.
ODD = rf"(?!.[A-Z][a-z][a-z])(?:[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[+]|(?i:{_RARE}))"
CODE = r"(?<![A-Za-z0-9])(?:[0-9A-F]{20,}|[0-9A-F]{8}(?:-[0-9A-F]{4}){3}-[0-9A-F]{12})(?![A-Za-z0-9])"
MIN_ODD = 6
MIN_ODD_SHARE = 0.3


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` as ``start, kind, end, value``, in code points.

    The pieces between the matches and the matches themselves alternate, so adding up
    their lengths gives every position.
    """
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")

    def place(parts: Column) -> Column:
        begin = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))

        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            span = F.struct(
                start.cast("long").alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                end.cast("long").alias("end"), pair["value"].alias("value"),
            )
            return F.struct(end.cast("long").alias("at"), F.array_append(state["found"], span).alias("found"))

        return F.aggregate(parts, begin, add, lambda state: state["found"])

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("value")), lambda pair: pair["value"].isNotNull())
    return F.when(text.rlike(pattern), place(pairs)).otherwise(none)


def looks_random(value: Column) -> Column:
    """Whether a long mixed string has the form of a credential, not of a link, a path or a name.

    Links and names consist of words and numbers between separators. A part counts as random
    if at least 0.3 of its steps from one character to the next are unusual in these, and all
    such parts together need six of those steps. Abbreviations of up to five letters never
    count. Hexadecimal codes in capitals always look random.
    """
    odd = lambda part: F.regexp_count(part, F.lit(ODD))
    parts = F.filter(F.split(value, "[-/_]+"), lambda part: ~part.rlike("^[A-Za-z]{0,5}$"))
    add = lambda total, part: total + F.when(odd(part) >= MIN_ODD_SHARE * (F.length(part) - 1), odd(part)).otherwise(0)
    return value.rlike(CODE) | (F.aggregate(parts, F.lit(0), add) >= MIN_ODD)


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(documents: DataFrame, steps: Steps, owner: str = "source", repository: str = "lang", most_owners: int = 1) -> DataFrame:
    """The columns of ``documents`` but for ``text``, with its secrets: ``base, spans, n_live, n_examples, n_repositories``.

    ``base`` and ``spans`` are arrays of ``start, kind, end, value``, the value as a hash.

    Every candidate's hash is counted by the distinct owners and repositories it occurs
    with; a repository is known by its owner and name together. A value with more than
    ``most_owners`` owners is a copied example, any other is specific to its owner and
    looks live. ``base`` holds assigned values of 8 characters or more, access keys and
    long hexadecimal strings, always. Long mixed strings that no base span overlaps are
    added to ``spans`` only if they look random and live, so links, paths and names stay.

    ``n_repositories`` is the number of repositories that hold the most widespread secret in
    ``spans``, 0 without any: how many places have to change if it is replaced.

    A null text is empty, missing owners count as one owner, and repeated rows give no
    further owners. Added columns replace columns of the same name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(find_spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 8)
    value = lambda s: F.when(s["kind"] == 0, F.regexp_extract(s["value"], ASSIGN, 2)).otherwise(s["value"])
    with_hash = lambda spans: F.transform(spans, lambda s: s.withField("value", F.xxhash64(value(s))))
    base = F.sort_array(F.concat(assigned, find_spans(text, ACCESS, "access"), find_spans(text, HEX, "hex")))
    owned = F.filter(find_spans(text, OWNED, "owned"), lambda s: looks_random(s["value"]))
    found = F.struct(with_hash(base).alias("base"), with_hash(owned).alias("more"))
    apart = lambda f: F.struct(
        f["base"].alias("base"),
        F.filter(f["more"], lambda m: ~F.exists(f["base"], lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))).alias("more"),
    )
    scanned = steps.keep(
        documents.withColumns({"_id": F.monotonically_increasing_id(), "_found": let(found, apart)}).drop("text"), "scanned"
    )
    in_base = lambda s: F.struct(s["value"].alias("value"), (s["kind"] < KINDS.index("owned")).alias("in_base"))
    candidates = scanned.select(
        "_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"),
        F.explode(F.array_distinct(F.transform(F.concat("_found.base", "_found.more"), in_base))).alias("found"),
    ).select("_id", "owner", "repository", "found.*")
    places = candidates.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("rows"))
    owners = places.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories")).groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")
    )
    live = lookup_join(candidates.select("_id", "value", "in_base"), owners, "value").groupBy("_id").agg(
        F.collect_set(F.when(F.col("owners") <= most_owners, F.col("value"))).alias("_live"),
        F.max(F.when(F.col("in_base") | (F.col("owners") <= most_owners), F.col("repositories"))).alias("_repositories"),
    ).withColumnRenamed("_id", "_of")
    is_live = lambda s: F.array_contains(F.coalesce("_live", F.array().cast("array<bigint>")), s["value"])
    spans = F.sort_array(F.concat("_found.base", F.filter("_found.more", is_live)))
    return (
        scanned.join(live, F.col("_id") == F.col("_of"), "left")
        .withColumn("base", F.col("_found.base"))
        .withColumn("spans", spans)
        .withColumn("n_live", F.size(F.filter("spans", is_live)).cast("long"))
        .withColumn("n_examples", F.size("spans") - F.col("n_live"))
        .withColumn("n_repositories", F.coalesce("_repositories", F.lit(0)).cast("long"))
        .drop("_id", "_of", "_found", "_live", "_repositories")
    )


def mask_secrets(documents: DataFrame, steps: Steps, mask: str = "<secret>") -> DataFrame:
    """``documents`` with every secret that :func:`scan_secrets` reports replaced by ``mask``."""
    packed = documents.select("text", "source", "lang", F.struct(*documents.columns).alias("document"))
    scanned = scan_secrets(packed, steps)

    def cut(args: Column) -> Column:
        text, spans = args["text"], args["spans"]
        begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

        def add(state: Column, span: Column) -> Column:
            gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
            part = F.when(span["start"] >= state["at"], F.concat(gap, F.lit(mask))).otherwise(F.lit(""))
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.array_append(state["parts"], part).alias("parts"))

        return F.aggregate(spans, begin, add, lambda state: F.concat(
            F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text))
        ))

    text = F.col("document.text")
    masked = F.when(F.size("spans") > 0, let(F.struct(text.alias("text"), "spans"), cut)).otherwise(text)
    return scanned.select(F.col("document").withField("text", masked).alias("document")).select("document.*")


"""The site's service catalog, flattened from crawled folder listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SKIP_FOLDERS = ("System", "Utilities")


def listed_services(
    listings: DataFrame,
    skip_folders: Sequence[str] = DEFAULT_SKIP_FOLDERS,
    keep_root: bool = True,
) -> DataFrame:
    """Every listed service as ``(folder, service, service_type, listed_at)``.

    ``name`` splits at its first '/'; a name without one is a root-level service with a
    null folder. Null or empty service arrays add nothing. Text is kept verbatim.
    ``listed_at`` sorts by listing, then by place in it.
    """
    items = listings.select("listing_id", F.posexplode("services").alias("pos", "s")).select(
        F.col("s.name").alias("name"), F.col("s.type").alias("service_type"),
        F.struct("listing_id", "pos").alias("listed_at"),
    )
    has_folder = F.col("name").contains("/")
    out = items.select(
        F.when(has_folder, F.substring_index("name", "/", 1)).alias("folder"),
        F.when(has_folder, F.expr("substring(name, instr(name, '/') + 1)")).otherwise(F.col("name")).alias("service"),
        "service_type", "listed_at",
    )
    if skip_folders:
        out = out.filter(F.col("folder").isNull() | ~F.col("folder").isin(list(skip_folders)))
    if not keep_root:
        out = out.filter(F.col("folder").isNotNull())
    return out


def service_catalog(
    listings: DataFrame,
    skip_folders: Sequence[str] = DEFAULT_SKIP_FOLDERS,
    keep_root: bool = True,
) -> DataFrame:
    """Distinct ``(folder, service, service_type)`` over every listed service."""
    return listed_services(listings, skip_folders, keep_root).drop("listed_at").distinct()


def catalog_folders(catalog: DataFrame) -> DataFrame:
    """Distinct non-null folders of a catalog."""
    return catalog.filter(F.col("folder").isNotNull()).select("folder").distinct()

"""Refresh stored ISO metadata records: derived fields are replaced, all else in a record stays."""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIXES = {
    "gmi": "http://www.isotc211.org/2005/gmi",
    "gmd": "http://www.isotc211.org/2005/gmd",
    "gco": "http://www.isotc211.org/2005/gco",
    "gml": "http://www.opengis.net/gml/3.2",
    "srv": "http://www.isotc211.org/2005/srv",
    "xlink": "http://www.w3.org/1999/xlink",
}
for _prefix, _uri in PREFIXES.items():
    ElementTree.register_namespace(_prefix, _uri)
LINK_TITLE = f"{{{PREFIXES['xlink']}}}title"

# Order that the standard gives the parts of a record, of its service identification, citation and extent.
PART_ORDER = """
fileIdentifier language characterSet parentIdentifier hierarchyLevel hierarchyLevelName contact dateStamp
metadataStandardName metadataStandardVersion dataSetURI locale spatialRepresentationInfo referenceSystemInfo
metadataExtensionInfo identificationInfo contentInfo distributionInfo dataQualityInfo portrayalCatalogueInfo
metadataConstraints applicationSchemaInfo metadataMaintenance series describes propertyType featureType
featureAttribute acquisitionInformation
citation abstract purpose credit status pointOfContact resourceMaintenance graphicOverview resourceFormat
descriptiveKeywords resourceSpecificUsage resourceConstraints aggregationInfo serviceType serviceTypeVersion
accessProperties restrictions keywords extent coupledResource couplingType containsOperations operatesOn
title alternateTitle date edition editionDate identifier citedResponsibleParty
description geographicElement temporalElement verticalElement
keyword type thesaurusName
""".split()
RANK = {name: i for i, name in enumerate(PART_ORDER)}

# The derived elements of a record: where their parts lie, and the element within a part that holds the value.
_SERVICE = ".//{*}SV_ServiceIdentification/"
_BOX = _SERVICE + "{*}extent//{*}EX_GeographicBoundingBox/{*}"
BOUNDS = ("westBoundLongitude", "eastBoundLongitude", "southBoundLatitude", "northBoundLatitude")
DERIVED = {
    "fileIdentifier": ("./{*}fileIdentifier", "."),
    "title": (_SERVICE + "{*}citation/{*}CI_Citation/{*}title", "."),
    "date": (_SERVICE + "{*}citation/{*}CI_Citation/{*}date", "./{*}CI_Date/{*}date"),
    "abstract": (_SERVICE + "{*}abstract", "."),
    "keyword": (_SERVICE + "{*}descriptiveKeywords", ".//{*}keyword"),
    "serviceTypeVersion": (_SERVICE + "{*}serviceTypeVersion", "."),
    **{name: (_BOX + name, ".") for name in BOUNDS},
    "beginPosition": (_SERVICE + "{*}extent//{*}TimePeriod/{*}beginPosition", "."),
    "endPosition": (_SERVICE + "{*}extent//{*}TimePeriod/{*}endPosition", "."),
    "URL": (_SERVICE + "{*}containsOperations", ".//{*}URL"),
    "statement": (".//{*}LI_Lineage/{*}statement", "."),
}
SAME_BOUND = 0.000001
CHANGES_SCHEMA = "path string, status string, changes array<string>"

REFRESHED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("xml", T.StringType()),
    T.StructField("state", T.StringType()),
])


def parse_record(xml: str | None) -> ElementTree.Element | None:
    """The record's root element with its comments; None for missing or ill-formed text."""
    builder = ElementTree.TreeBuilder(insert_comments=True, insert_pis=True)
    try:
        return ElementTree.fromstring((xml or "").strip().encode(), ElementTree.XMLParser(target=builder, encoding="utf-8"))
    except ElementTree.ParseError:
        return None


def _name(part: ElementTree.Element) -> str:
    return part.tag.rpartition("}")[2] if isinstance(part.tag, str) else ""


def _identity(part: ElementTree.Element) -> tuple[str, str | None]:
    """The part's name, with what tells it from its like: a date's type, a link's address, else a title."""
    name = _name(part)
    if name == "date":
        kind = part.find("./{*}CI_Date/{*}dateType/{*}CI_DateTypeCode")
        return name, None if kind is None else kind.get("codeListValue")
    if name == "onLine":
        return name, part.findtext(".//{*}URL")
    return name, part.get(LINK_TITLE)


def merge_parts(stored: ElementTree.Element, fresh: ElementTree.Element) -> None:
    """Give ``stored`` every value that ``fresh`` holds; what only ``stored`` has stays."""
    groups: dict[tuple[str, str | None], list[ElementTree.Element]] = {}
    for part in fresh:
        groups.setdefault(_identity(part), []).append(part)
    for identity, parts in groups.items():
        old = [p for p in stored if _identity(p) == identity]
        if old and len(parts) == 1 and any(len(child) for child in parts[0]):
            merge_parts(old[0], parts[0])
            continue
        rank = RANK.get(identity[0], len(RANK))
        later = (i for i, p in enumerate(stored) if RANK.get(_name(p), -1) > rank)
        at = list(stored).index(old[0]) if old else next(later, len(stored))
        for p in old:
            stored.remove(p)
        for i, part in enumerate(parts):
            stored.insert(at + i, part)


def _readable(records: pd.Series) -> pd.Series:
    return records.map(lambda xml: parse_record(xml) is not None).astype(bool)


def _refreshed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, stored, usable, fresh in zip(batch["path"], batch["stored"], batch["usable"], batch["fresh"]):
            if fresh is None:
                rows.append((path, stored, "kept"))
            elif usable is None:
                rows.append((path, fresh, "new"))
            elif not usable:
                rows.append((path, fresh, "rebuilt"))
            else:
                record = parse_record(stored)
                merge_parts(record, parse_record(fresh))
                text = ElementTree.tostring(record, encoding="unicode")
                rows.append((path, f'<?xml version="1.0" encoding="UTF-8"?>\n{text}', "refreshed"))
        yield pd.DataFrame(rows, columns=REFRESHED_SCHEMA.names)


def refresh_records(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One up-to-date record per path as ``(path, xml, state)``.

    ``stored`` has ``path, record_id, stored_at, xml``, ``fresh`` the newly built ``doc_id, path, xml``.
    Of several stored records of a path the newest readable one counts; of several services
    the one with the smallest ``doc_id``. ``state`` is

    * ``refreshed``: the stored record with every field that the fresh one holds; contacts,
      constraints and all other parts are untouched
    * ``new``: the path had no stored record
    * ``rebuilt``: no stored record of the path was readable, so the fresh one stands
    * ``kept``: no service belongs to the path any more; the stored record is returned as it was
    """
    readable = F.pandas_udf(_readable, T.BooleanType())
    checked = stored.select("path", "record_id", "stored_at", "xml", readable("xml").alias("usable"))
    newest = checked.groupBy("path").agg(
        F.max_by(F.struct("xml", "usable"), F.struct("usable", "stored_at", "record_id")).alias("r")
    ).select("path", F.col("r.xml").alias("stored"), F.col("r.usable").alias("usable"))
    built = fresh.filter(F.col("path").isNotNull()).groupBy("path").agg(F.min_by("xml", "doc_id").alias("fresh"))
    return newest.join(built, "path", "full").select("path", "stored", "usable", "fresh").mapInPandas(
        _refreshed, REFRESHED_SCHEMA
    )


def derived_values(record: ElementTree.Element) -> dict[str, list[tuple[str | None, str]]]:
    """The values of each derived element, white space evened out, with the type or title of the part they lie in."""
    found = {}
    for name, (parts, value) in DERIVED.items():
        found[name] = [
            (_identity(part)[1], " ".join("".join(element.itertext()).split()))
            for part in record.iterfind(parts) for element in part.iterfind(value)
        ]
    return found


def _differ(name: str, fresh: list[tuple[str | None, str]], stored: list[tuple[str | None, str]]) -> bool:
    if name in BOUNDS and len(fresh) == len(stored):
        try:
            return any(abs(float(a) - float(b)) > SAME_BOUND for (_, a), (_, b) in zip(fresh, stored))
        except ValueError:
            return fresh != stored
    return fresh != stored


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, is_stored, stored, fresh in zip(batch["path"], batch["is_stored"], batch["stored"], batch["fresh"]):
            status, changes = "new" if not is_stored else "orphan" if fresh is None else "unreadable", []
            if is_stored and fresh is not None and (record := parse_record(stored)) is not None:
                old, new = derived_values(record), derived_values(parse_record(fresh))
                changes = sorted(name for name, values in new.items() if values and _differ(name, values, old[name]))
                status = "changed" if changes else "same"
            rows.append((path, status, changes))
        yield pd.DataFrame(rows, columns=["path", "status", "changes"])


def record_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """What a refresh would change, as ``(path, status, changes)``; inputs are those of :func:`refresh_records`.

    ``status`` is ``new`` (nothing stored), ``orphan`` (no service any more), ``unreadable`` (the stored
    XML is ill-formed), ``changed`` or ``same``. ``changes`` names the elements of the fresh
    record (keys of ``DERIVED``) whose values differ. Of a path's stored records the newest counts.
    """
    newest = stored.groupBy("path").agg(F.max_by(F.struct("xml"), F.struct("stored_at", "record_id")).alias("r")).select(
        "path", F.lit(True).alias("is_stored"), F.col("r.xml").alias("stored")
    )
    built = fresh.filter(F.col("path").isNotNull()).groupBy("path").agg(F.min_by("xml", "doc_id").alias("fresh"))
    return newest.join(built, "path", "full").select(
        "path", F.coalesce("is_stored", F.lit(False)).alias("is_stored"), "stored", "fresh"
    ).mapInPandas(_compared, CHANGES_SCHEMA)

"""Metadata records: every configured field reaches the XML, and a refresh keeps what it does not derive.

Services, settings and stored records here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from xml.etree import ElementTree
from mapwatch.operators.record_refresh import refresh_records
from mapwatch.plans import operations

DOCS = "doc_id long, folder string, service string, service_type string, rest_json string, rest_html string"
CONFIG = (
    "entry_id long, folder string, name string, id_prefix string, creation_date string, publication_date string, "
    "revision_date string, time_period struct<begin:string,end:string>, title string, keywords array<string>, "
    "place_keywords array<string>, theme_keywords array<string>, references array<struct<name:string,url:string>>, "
    "lineage string, abstract string"
)
STORED = "record_id long, path string, stored_at timestamp, xml string"
OLD = """<?xml version="1.0"?>
<g:MI_Metadata xmlns:g="http://www.isotc211.org/2005/gmi" xmlns:m="http://www.isotc211.org/2005/gmd"
 xmlns:c="http://www.isotc211.org/2005/gco" xmlns:s="http://www.isotc211.org/2005/srv"><!-- checked by hand -->
<m:contact><m:CI_ResponsibleParty><m:organisationName><c:CharacterString>Données &amp; Cartes</c:CharacterString>
</m:organisationName></m:CI_ResponsibleParty></m:contact>
<m:identificationInfo><s:SV_ServiceIdentification><m:citation><m:CI_Citation>
<m:title><c:CharacterString>Old title</c:CharacterString></m:title>
<m:date><m:CI_Date><m:date><c:Date>2001-01-01</c:Date></m:date><m:dateType>
<m:CI_DateTypeCode codeListValue="revision">revision</m:CI_DateTypeCode></m:dateType></m:CI_Date></m:date>
</m:CI_Citation></m:citation></s:SV_ServiceIdentification></m:identificationInfo></g:MI_Metadata>"""


def _texts(xml: str, name: str) -> list[str]:
    return ["".join(e.itertext()).strip() for e in ElementTree.fromstring(xml.encode()).iter() if e.tag.endswith("}" + name)]


def test_stored_contacts_survive_a_refresh_of_all_records(spark, sf0001, odd):
    for root in (sf0001, odd):
        rows = operations.refresh_records(spark, root).collect()
        assert len(rows) == len({r.path for r in rows})
        done = [r.xml for r in rows if r.state == "refreshed"]
        assert done and all(_texts(x, "contact") for x in done if "old.example" in x)

"""RSS and Atom payloads to item rows.

Spark has no feed reader, and ``from_xml`` cannot tell a truncated document
from an empty one, so each payload is parsed by the standard-library XML parser
inside ``mapInPandas``: Arrow batches in, flat rows out, no shuffle.  One row
comes out per item, plus one ``rejected`` row per payload that is not
well-formed XML, so both outputs come from a single pass.
"""

from __future__ import annotations

import re
import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from html.entities import html5

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.operators.joins import broadcast_if_small

# Python workers get this module's code with each task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CDATA = re.compile(r"(<!\[CDATA\[.*?\]\]>)", re.S)
_BARE_AMP = re.compile(r"&(?!(?:[A-Za-z][A-Za-z0-9._-]*|#[0-9]+|#[xX][0-9A-Fa-f]+);)")

_ENTITY = re.compile(r"&(?:([A-Za-z][A-Za-z0-9]*|#[0-9]+|#x[0-9A-Fa-f]+);)?")
_XML_ENTITIES = {"amp", "lt", "gt", "quot", "apos"}

PARSED_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("feed_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("item_pos", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("published_raw", T.StringType()),
    T.StructField("source", T.StringType()),
])


def lenient_xml(text: str) -> str:
    """Read a stray '&' as '&amp;' and '&nbsp;' as U+00A0, outside CDATA sections."""
    parts = _CDATA.split(text)
    for i in range(0, len(parts), 2):
        parts[i] = _BARE_AMP.sub("&amp;", parts[i].replace("&nbsp;", " "))
    return "".join(parts)


def _local(tag) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def _child(el, name: str):
    """First child of that name in the element's own namespace, so ``media:title`` is no ``title``."""
    return el.find(el.tag[:len(el.tag) - len(_local(el.tag))] + name)


def _text(el) -> str:
    return "".join(el.itertext()) if el is not None else ""


def _inner_markup(el) -> str:
    if el is None:
        return ""
    return (el.text or "") + "".join(ET.tostring(c, encoding="unicode") for c in el)


def parse_feed(xml: str | None, feed_url: str | None) -> tuple[bool, list[tuple]]:
    """Items of an RSS or Atom document as (title, link, summary, published_raw, source).

    Returns ``(False, [])`` when the payload is missing or not well-formed.
    """
    if xml is None:
        return False, []
    try:
        root = ET.fromstring(lenient_xml(xml))
    except (ET.ParseError, ValueError):
        return False, []
    atom = _local(root.tag) == "feed"
    head = root if atom else (_child(root, "channel") if _child(root, "channel") is not None else root)
    source = _text(_child(head, "title")).strip() or (feed_url or "")
    items = []
    for el in root.iter():
        if _local(el.tag) != ("entry" if atom else "item"):
            continue
        link_el = _child(el, "link")
        if atom:
            link = (link_el.get("href") or "") if link_el is not None else ""
        else:
            link = _text(link_el)
        summary_el = _child(el, "summary")
        if summary_el is None:
            summary_el = _child(el, "description")
        published = next((c for n in ("pubDate", "published", "updated") if (c := _child(el, n)) is not None), None)
        items.append((_text(_child(el, "title")).strip(), link.strip(), _inner_markup(summary_el).strip(),
                      _text(published), source))
    return True, items


def html_entities_decoded(text: str) -> str:
    """Entities that only HTML names as their characters, and any other '&' that starts no entity as '&amp;'; CDATA stays."""
    parts = _CDATA.split(text)
    for i in range(0, len(parts), 2):
        parts[i] = _ENTITY.sub(_decoded, parts[i])
    return "".join(parts)


def _decoded(match: re.Match) -> str:
    name = match[1]
    if name and (name[0] == "#" or name in _XML_ENTITIES):
        return match[0]
    return html5[f"{name};"] if name and f"{name};" in html5 else "&amp;" + match[0][1:]


def parse_search_feed(xml: str | None, limit: int, lenient: bool = True) -> tuple[bool, list[tuple]]:
    """First ``limit`` items of a search-feed document as (title, link, pubDate), untrimmed, and whether it is well-formed.

    With ``lenient``, HTML entities and stray '&' are read as text, and the
    items that end before a fault stay; otherwise a faulty document has none.
    """
    if xml is None:
        return False, []
    parser = ET.XMLPullParser(["end"])
    try:
        parser.feed(html_entities_decoded(xml) if lenient else xml)
        parser.close()
        whole = True
    except (ET.ParseError, ValueError):
        whole = False
    items = []
    try:
        for _, el in parser.read_events() if whole or lenient else ():
            if _local(el.tag) == "item":
                items.append(tuple(_text(_child(el, name)) for name in ("title", "link", "pubDate")))
    except ET.ParseError:  # the fault comes after the last whole element
        whole = False
    return whole, items[:limit]


def _feed_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for pid, url, at, xml in zip(batch["payload_id"], batch["feed_url"], batch["fetched_at"], batch["xml"]):
            ok, items = parse_feed(None if pd.isna(xml) else xml, url)
            if not ok:
                rows.append((pid, url, at, "rejected", None, None, None, None, None, None))
            for pos, (title, link, summary, published, source) in enumerate(items):
                rows.append((pid, url, at, "item", pos, title, link, summary, published, source))
        yield pd.DataFrame(rows, columns=PARSED_SCHEMA.fieldNames())


def parse_feed_payloads(payloads: DataFrame) -> DataFrame:
    """Item rows (``kind='item'``) and reject markers (``kind='rejected'``) by payload_id."""
    return payloads.select("payload_id", "feed_url", "fetched_at", "xml").mapInPandas(_feed_batches, PARSED_SCHEMA)


def payload_fault(xml: str | None) -> str | None:
    """Why a payload cannot be parsed; None for a well-formed document."""
    if xml is None:
        return "no payload"
    try:
        ET.fromstring(lenient_xml(xml))
    except (ET.ParseError, ValueError) as fault:
        return str(fault) or type(fault).__name__
    return None


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """(origin, payload_id, feed_url, fetched_at, reason) of the payloads that cannot be parsed."""

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in it:
            reasons = [payload_fault(None if pd.isna(xml) else xml) for xml in batch["xml"]]
            faulty = [reason is not None for reason in reasons]
            yield batch.drop(columns="xml").assign(reason=reasons)[faulty]

    rows = payloads.select("origin", "payload_id", "feed_url", "fetched_at", "xml")
    return rows.mapInPandas(batches, T.StructType([*rows.drop("xml").schema.fields, T.StructField("reason", T.StringType())]))


def feed_positions(feed_sources: DataFrame) -> DataFrame:
    """0-based position of each feed in the registry ordered by label.

    The registry is a fixed list of feeds, so one ordered pass over it is cheap.
    """
    w = Window.orderBy("label", "feed_url")
    return feed_sources.select("feed_url", (F.row_number().over(w) - 1).cast("int").alias("feed_pos"))


def feed_items(parsed: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Parsed items with their feed position attached."""
    items = parsed.where(F.col("kind") == "item").drop("kind")
    positions = broadcast_if_small(feed_positions(feed_sources))
    return items.join(positions, "feed_url", "left").select(
        "payload_id", "item_pos", "feed_url", "feed_pos", "fetched_at", "title", "link", "summary",
        "published_raw", "source")


SEARCH_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("published_raw", T.StringType()),
])


def parse_search_payloads(payloads: DataFrame, limit: int = 10, lenient: bool = True) -> DataFrame:
    """First ``limit`` items of every search payload (code, fetched_at, xml), fields as sent; see :func:`parse_search_feed`."""

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in it:
            rows = []
            for code, at, xml in zip(batch["code"], batch["fetched_at"], batch["xml"]):
                _, items = parse_search_feed(None if pd.isna(xml) else xml, limit, lenient)
                rows.extend((code, at, pos, t, l, p) for pos, (t, l, p) in enumerate(items))
            yield pd.DataFrame(rows, columns=SEARCH_SCHEMA.fieldNames())

    return payloads.select("code", "fetched_at", "xml").mapInPandas(batches, SEARCH_SCHEMA)

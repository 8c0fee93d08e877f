"""Feed polls to typed entry rows, as one Spark job.

A landed poll is ``feed_url, poll_id, fetched_ms, body, error``.  A small helper
reads the body with an XML parser, which settles whether it is well-formed, and
writes it again in one plain form: entities resolved, one spelling for the names
that count, XHTML as text.  The root element picks the dialect (RSS 2.0 or Atom
1.0); ``from_xml`` parses the plain form with that dialect's schema.  A poll whose fetch failed, or
whose body is not a well-formed RSS 2.0 or Atom 1.0 document, yields no
entries and does not affect the others; :func:`poll_failures` lists those.

Entries follow the delivered-entry schema: ``source`` (feed metadata; its
``uri`` is the URL requested), ``uri``, ``title``, ``links``, ``content``,
``description``, ``enclosures``, ``published_ms``, ``updated_ms`` (NULL when
absent), ``authors`` and ``contributors``.  Lists are empty, never NULL.
Element text has CDATA unwrapped and entities decoded once; surrounding white
space is kept.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chirpline.functions.dates import feed_millis
from chirpline.session import ship_package

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
    "valueTag": "_VALUE",
}

_TEXT = "struct<_VALUE: string, _type: string>"
_ATOM_LINK = "array<struct<_href: string, _rel: string, _type: string, _title: string, _length: string>>"
_ATOM_PERSON = "array<struct<name: string, uri: string, email: string>>"

RSS_SCHEMA = (
    "_version string, channel struct<"
    "title: string, link: string, description: string, item: array<struct<"
    "guid: struct<_VALUE: string, _isPermaLink: string>, title: string, link: string, "
    "description: string, `content:encoded`: array<string>, pubDate: string, "
    "enclosure: array<struct<_url: string, _type: string, _length: string>>, "
    "author: array<string>>>>, "
    "_corrupt_record string"
)
# Text-only elements are plain strings: this Spark version mis-reads an entry
# title declared with a value tag.  The corrupt-record field must come last.
ATOM_SCHEMA = (
    f"_xmlns string, title string, subtitle string, link {_ATOM_LINK}, "
    f"entry array<struct<id: string, title: string, summary: {_TEXT}, "
    f"content: array<struct<_VALUE: string, _type: string, _src: string>>, link: {_ATOM_LINK}, "
    f"published: string, updated: string, author: {_ATOM_PERSON}, contributor: {_ATOM_PERSON}>>, "
    f"_corrupt_record string"
)

ATOM = "{http://www.w3.org/2005/Atom}"
# Elements of other namespaces that RSS entries use, as the schemas spell them. Both kinds
# of author share one name, which keeps them in document order.
RSS_EXTENSIONS = {"{http://purl.org/dc/elements/1.1/}creator": "author",
                  "{http://purl.org/rss/1.0/modules/content/}encoded": "content:encoded"}

ENTRY_SCHEMA = (
    "feed_url string, poll_id bigint, fetched_ms bigint, "
    "source struct<feed_type: string, uri: string, title: string, description: string, link: string>, "
    "uri string, title string, links array<struct<href: string, title: string>>, "
    "content array<struct<content_type: string, mode: string, value: string>>, "
    "description struct<content_type: string, mode: string, value: string>, "
    "enclosures array<struct<url: string, enclosure_type: string, length: bigint>>, "
    "published_ms bigint, updated_ms bigint, "
    "authors array<struct<name: string, uri: string, email: string>>, "
    "contributors array<struct<name: string, uri: string, email: string>>"
)


def plain_feed(body: str | None) -> tuple[str | None, str | None]:
    """``feed_type`` and plain form of a feed document; nulls if it isn't one.

    Elements count by namespace: those of the dialect lose their prefix and all
    unknown ones are renamed, so that none is taken for another. An XHTML construct
    of Atom becomes the text of its inner markup.
    """
    try:
        root = ElementTree.fromstring((body or "").removeprefix("\ufeff"))
    except ElementTree.ParseError:
        return None, None
    if root.tag == "rss" and root.get("version") == "2.0":
        kind, own, others = "rss_2.0", "", RSS_EXTENSIONS
    elif root.tag == ATOM + "feed":
        kind, own, others = "atom_1.0", ATOM, {}
        for part in root.iter():
            if part.tag.startswith(ATOM) and part.get("type") == "xhtml" and len(part):
                inner = "".join(ElementTree.tostring(child, encoding="unicode") for child in part)
                text = (part.text or "") + inner
                del part[:]
                part.text = text
    else:
        return None, None
    for part in root.iter():
        if not isinstance(part.tag, str):
            continue
        local = part.tag.removeprefix(own)
        part.tag = others.get(part.tag, local if "{" not in local and part.tag.startswith(own) else "other")
        for name in [n for n in part.attrib if "{" in n]:
            del part.attrib[name]
    root.set("xmlns:content", "content")
    return kind, ElementTree.tostring(root, encoding="unicode")


@F.pandas_udf(StructType([StructField("feed_type", StringType()), StructField("xml", StringType())]))
def _plain(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([plain_feed(body) for body in bodies], columns=["feed_type", "xml"])


def classify_polls(polls: DataFrame) -> DataFrame:
    """Add ``feed_type`` (``rss_2.0``/``atom_1.0``/NULL), ``doc`` structs and ``status``.

    ``status`` is ``ok``, ``fetch`` (error or no body) or ``parse`` (not a
    well-formed RSS 2.0 or Atom 1.0 document).  Each body is parsed once,
    by the parser of its dialect.
    """
    ship_package(polls.sparkSession)
    fetched = F.col("error").isNull() & F.col("body").isNotNull()
    feed_type, xml = F.col("_plain.feed_type"), F.col("_plain.xml")
    # Each parsed document sits behind a one-element generator: the
    # optimizer then neither copies the parser into later filters nor prunes
    # its schema, which this Spark version gets wrong for ``from_xml``.
    typed = (polls.select("*", F.explode(F.array(_plain(F.when(fetched, F.col("body"))))).alias("_plain"))
             .withColumn("feed_type", feed_type)
             .select("*", F.explode(F.array(F.when(feed_type == "rss_2.0", F.from_xml(
                 xml, RSS_SCHEMA, XML_OPTIONS)))).alias("rss"))
             .select("*", F.explode(F.array(F.when(feed_type == "atom_1.0", F.from_xml(
                 xml, ATOM_SCHEMA, XML_OPTIONS)))).alias("atom"))
             .drop("_plain"))
    parsed = F.col("feed_type").isNotNull()
    status = (F.when(~fetched, F.lit("fetch")).when(parsed, F.lit("ok"))
              .otherwise(F.lit("parse")))
    return typed.withColumn("status", status)


def poll_failures(classified: DataFrame) -> DataFrame:
    """``poll_id, feed_url, fetched_ms, reason, error`` for polls yielding no feed."""
    return (classified.where(F.col("status") != "ok")
            .select("poll_id", "feed_url", "fetched_ms", F.col("status").alias("reason"), "error"))


def _null() -> Column:
    return F.lit(None).cast("string")

_PEOPLE = "array<struct<name: string, uri: string, email: string>>"


def _empty(c: Column) -> Column:
    return F.coalesce(c, F.array())


def _people(names: Column) -> Column:
    return F.transform(_empty(names), lambda n: F.struct(
        n.alias("name"), _null().alias("uri"), _null().alias("email")))


def _rss_entry(e: Column) -> Column:
    primary = F.when(e["link"].isNotNull(),
                     F.array(F.struct(e["link"].alias("href"), F.lit("").alias("title"))))
    content = F.transform(_empty(e["content:encoded"]), lambda v: F.struct(
        _null().alias("content_type"), _null().alias("mode"), v.alias("value")))
    description = F.when(e["description"].isNotNull(), F.struct(
        _null().alias("content_type"), _null().alias("mode"), e["description"].alias("value")))
    enclosures = F.transform(_empty(e["enclosure"]), lambda x: F.struct(
        x["_url"].alias("url"), x["_type"].alias("enclosure_type"),
        x["_length"].try_cast("bigint").alias("length")))
    return F.struct(
        F.coalesce(e["guid"]["_VALUE"], e["link"]).alias("uri"), e["title"].alias("title"),
        _empty(primary).alias("links"), content.alias("content"), description.alias("description"),
        enclosures.alias("enclosures"), feed_millis(e["pubDate"]).alias("published_ms"),
        F.lit(None).cast("bigint").alias("updated_ms"),
        _people(e["author"]).alias("authors"),
        F.array().cast(_PEOPLE).alias("contributors"))


def _is_alternate(link: Column) -> Column:
    return link["_rel"].isNull() | (link["_rel"] == "alternate")


def _atom_entry(e: Column) -> Column:
    links = _empty(e["link"])
    first_alt = F.get(F.filter(links, _is_alternate), 0)
    primary = F.when(first_alt.isNotNull(),
                     F.array(F.struct(first_alt["_href"].alias("href"), F.lit("").alias("title"))))
    listed = F.transform(links, lambda x: F.struct(x["_href"].alias("href"),
                                                   x["_title"].alias("title")))
    content = F.transform(_empty(e["content"]), lambda v: F.struct(
        v["_type"].alias("content_type"), _null().alias("mode"), v["_VALUE"].alias("value")))
    description = F.when(e["summary"].isNotNull(), F.struct(
        e["summary"]["_type"].alias("content_type"), _null().alias("mode"),
        e["summary"]["_VALUE"].alias("value")))
    enclosures = F.transform(F.filter(links, lambda x: x["_rel"] == "enclosure"), lambda x: F.struct(
        x["_href"].alias("url"), x["_type"].alias("enclosure_type"),
        x["_length"].try_cast("bigint").alias("length")))
    return F.struct(
        e["id"].alias("uri"), e["title"].alias("title"),
        F.concat(_empty(primary), listed).alias("links"), content.alias("content"),
        description.alias("description"), enclosures.alias("enclosures"),
        feed_millis(e["published"]).alias("published_ms"),
        feed_millis(e["updated"]).alias("updated_ms"),
        _empty(e["author"]).alias("authors"), _empty(e["contributor"]).alias("contributors"))


def _source() -> Column:
    ch = F.col("rss.channel")
    feed = F.col("atom")
    alt = F.filter(_empty(feed["link"]), _is_alternate)
    rss = F.struct(F.lit("rss_2.0").alias("feed_type"), F.col("feed_url").alias("uri"),
                   ch["title"].alias("title"), ch["description"].alias("description"),
                   ch["link"].alias("link"))
    atom = F.struct(F.lit("atom_1.0").alias("feed_type"), F.col("feed_url").alias("uri"),
                    feed["title"].alias("title"), feed["subtitle"].alias("description"),
                    F.get(alt, 0)["_href"].alias("link"))
    return F.when(F.col("feed_type") == "rss_2.0", rss).otherwise(atom)


def parse_entries(classified: DataFrame) -> DataFrame:
    """Entry rows of every well-formed feed body, RSS and Atom in one pass."""
    rss = F.transform(_empty(F.col("rss.channel.item")), _rss_entry)
    atom = F.transform(_empty(F.col("atom.entry")), _atom_entry)
    entries = F.when(F.col("feed_type") == "rss_2.0", rss).otherwise(atom)
    exploded = classified.where(F.col("status") == "ok").select(
        "feed_url", "poll_id", "fetched_ms", _source().alias("source"),
        F.explode(entries).alias("e"))
    return exploded.select("feed_url", "poll_id", "fetched_ms", "source", "e.*")


def parse_polls(polls: DataFrame, dedup: bool = True) -> DataFrame:
    """Landed polls to entry rows; repeated copies of a poll count once.

    Copies of a poll share its ``poll_id``, so the dedup shuffles by that id
    alone (a poll is small; no key is hot).
    """
    if dedup:
        polls = polls.dropDuplicates(["poll_id"])
    return parse_entries(classify_polls(polls))

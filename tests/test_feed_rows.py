"""Feed parsing on the sf0.01 polls against a plain Python XML parse of each body."""

import os
import re
import xml.etree.ElementTree as ET

import pytest

from chirpline.plans import polls

ATOM = "{http://www.w3.org/2005/Atom}"
DECLARATION = re.compile(r"^\ufeff?\s*<\?xml[^>]*\?>")


def python_parse(body):
    """(feed_type, title, [(uri, title)]) of a body, or None when it is no feed."""
    try:
        root = ET.fromstring(DECLARATION.sub("", body))
    except ET.ParseError:
        return None
    if root.tag == "rss" and root.get("version") == "2.0":
        channel = root.find("channel")
        items = channel.findall("item") if channel is not None else []
        rows = []
        for item in items:
            guid, link = item.findtext("guid"), item.findtext("link")
            rows.append((guid if guid is not None else link, item.findtext("title")))
        return "rss_2.0", channel.findtext("title") if channel is not None else None, rows
    if root.tag == ATOM + "feed":
        rows = [(e.findtext(ATOM + "id"), e.findtext(ATOM + "title"))
                for e in root.findall(ATOM + "entry")]
        return "atom_1.0", root.findtext(ATOM + "title"), rows
    return None


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_rows_and_failures_match_python_parse(spark, folder):
    raw = {}
    for r in spark.read.parquet(f"{folder}/feed_polls.parquet").collect():
        raw[r["poll_id"]] = r
    want_rows, want_failures = [], {}
    for pid, r in raw.items():
        if r["error"] is not None or r["body"] is None:
            want_failures[pid] = "fetch"
            continue
        parsed = python_parse(r["body"])
        if parsed is None:
            want_failures[pid] = "parse"
            continue
        feed_type, feed_title, rows = parsed
        want_rows += [(pid, feed_type, feed_title, uri, title) for uri, title in rows]
    got_failures = {r["poll_id"]: r["reason"] for r in polls.feed_poll_failures(spark, folder)
                    .collect()}
    assert got_failures == want_failures
    got_rows = [(r["poll_id"], r["feed_type"], r["feed_title"], r["uri"], r["title"])
                for r in polls.feed_entry_rows(spark, folder).collect()]
    assert sorted(got_rows, key=repr) == sorted(want_rows, key=repr)


def _millis(text, kind):
    from datetime import datetime
    from email.utils import parsedate_to_datetime

    if text is None:
        return None
    try:
        if kind == "rfc822":
            return int(parsedate_to_datetime(text.strip()).timestamp() * 1000)
        return int(datetime.fromisoformat(text.strip()).timestamp() * 1000)
    except (TypeError, ValueError):
        return None


def python_entries(poll_id, body, fetched_ms):
    """Flattened parts of every entry, read with ElementTree."""
    try:
        root = ET.fromstring(DECLARATION.sub("", body))
    except ET.ParseError:
        return None
    out = {"links": [], "enclosures": [], "people": [], "blocks": [], "dates": []}
    if root.tag == "rss" and root.get("version") == "2.0":
        channel = root.find("channel")
        for item in (channel.findall("item") if channel is not None else []):
            guid, link = item.findtext("guid"), item.findtext("link")
            uri = guid if guid is not None else link
            if link is not None:
                out["links"].append((poll_id, uri, 1, link, ""))
            for e in item.findall("enclosure"):
                length = e.get("length")
                out["enclosures"].append((poll_id, uri, e.get("url"), e.get("type"),
                                          int(length) if length and length.isdigit() else None))
            for p in item:
                if p.tag in ("author", "{http://purl.org/dc/elements/1.1/}creator"):
                    out["people"].append((poll_id, uri, "author", p.text, None, None))
            for c in item.findall("{*}encoded"):
                out["blocks"].append((poll_id, uri, "content", c.text, None))
            d = item.find("description")
            if d is not None:
                out["blocks"].append((poll_id, uri, "description", d.text, None))
            published = _millis(item.findtext("pubDate"), "rfc822")
            out["dates"].append((poll_id, uri, published if published is not None else fetched_ms,
                                 fetched_ms))
        return out
    if root.tag == ATOM + "feed":
        for e in root.findall(ATOM + "entry"):
            uri = e.findtext(ATOM + "id")
            links = e.findall(ATOM + "link")
            alternates = [x for x in links if x.get("rel") in (None, "alternate")]
            listed = ([(alternates[0].get("href"), "")] if alternates else []) + [
                (x.get("href"), x.get("title")) for x in links]
            out["links"] += [(poll_id, uri, i + 1, h, t) for i, (h, t) in enumerate(listed)]
            for x in links:
                if x.get("rel") == "enclosure":
                    length = x.get("length")
                    out["enclosures"].append((poll_id, uri, x.get("href"), x.get("type"),
                                              int(length) if length and length.isdigit() else None))
            for role in ("author", "contributor"):
                for p in e.findall(ATOM + role):
                    out["people"].append((poll_id, uri, role, p.findtext(ATOM + "name"),
                                          p.findtext(ATOM + "uri"), p.findtext(ATOM + "email")))
            for c in e.findall(ATOM + "content"):
                out["blocks"].append((poll_id, uri, "content", c.text, c.get("type")))
            s = e.find(ATOM + "summary")
            if s is not None:
                out["blocks"].append((poll_id, uri, "description", s.text, s.get("type")))
            published = _millis(e.findtext(ATOM + "published"), "iso")
            updated = _millis(e.findtext(ATOM + "updated"), "iso")
            out["dates"].append((poll_id, uri, published if published is not None else fetched_ms,
                                 updated if updated is not None else fetched_ms))
        return out
    return None


def test_flattened_parts_match_python_parse(spark, folder):
    want = {"links": [], "enclosures": [], "people": [], "blocks": [], "dates": []}
    for r in spark.read.parquet(f"{folder}/feed_polls.parquet").dropDuplicates(["poll_id"]).collect():
        if r["error"] is not None or r["body"] is None:
            continue
        parts = python_entries(r["poll_id"], r["body"], r["fetched_ms"])
        for key, rows in (parts or {}).items():
            want[key] += rows
    jobs = {"links": polls.entry_links, "enclosures": polls.entry_enclosures,
            "people": polls.entry_people, "blocks": polls.entry_content_blocks,
            "dates": polls.entry_dates}
    for key, job in jobs.items():
        got = [tuple(r) for r in job(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(want[key], key=repr), key

"""Plain-Python parsers of the two dump formats, written independently of
the Spark readers, used by the tests as brute-force expectations."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

MISSING = -911
PREFIX = "INSERT INTO `pagelinks` VALUES "


def _int(text):
    return int(text) if text is not None and text.strip() != "" else None


def _text(elem):
    if elem is None or elem.text is None or elem.text == "":
        return None
    return elem.text


def parse_page_chunk(xml: str):
    """(reason, page): reason None for a good page, else 'malformed' or
    'missing_field'. page = (title, ns, id, [revision dicts])."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "malformed", None
    if root.tag != "page":
        return "malformed", None
    try:
        title = _text(root.find("title"))
        ns = _int(root.findtext("ns"))
        pid = _int(root.findtext("id"))
    except ValueError:
        return "malformed", None
    revs = []
    missing = title is None or ns is None or pid is None
    for r in root.findall("revision"):
        rid = _int(r.findtext("id"))
        ts_text = r.findtext("timestamp")
        ts = None
        if ts_text:
            try:
                ts = int(dt.datetime.strptime(ts_text, "%Y-%m-%dT%H:%M:%SZ")
                         .replace(tzinfo=dt.timezone.utc).timestamp())
            except ValueError:
                ts = None
        if rid is None or ts is None:
            missing = True
        c = r.find("contributor")
        user = _text(c.find("username")) if c is not None else None
        cid = _int(c.findtext("id")) if c is not None else None
        ip = _text(c.find("ip")) if c is not None else None
        t = r.find("text")
        revs.append({
            "r_id": rid, "r_parent_id": _int(r.findtext("parentid")) or (
                MISSING if _int(r.findtext("parentid")) is None else _int(r.findtext("parentid"))),
            "r_timestamp": ts,
            "r_username": user if user is not None else "No name",
            "r_contributor_id": cid if cid is not None else MISSING,
            "r_contributor_ip": ip,
            "r_minor": None,
            "r_comment": _text(r.find("comment")), "r_model": _text(r.find("model")),
            "r_format": _text(r.find("format")),
            "r_text_id": _int(t.get("id")) if t is not None and t.get("id") else MISSING,
            "r_text_bytes": _int(t.get("bytes")) if t is not None and t.get("bytes") else MISSING,
            "r_sha1": _text(r.find("sha1")),
        })
    if missing:
        return "missing_field", None
    return None, (title, ns, pid, revs)


def redirect_target(xml: str):
    """Target title of a good page chunk's <redirect/>, or None."""
    reason, _ = parse_page_chunk(xml)
    if reason:
        return None
    r = ET.fromstring(xml).find("redirect")
    return None if r is None else r.get("title")


FLAT_KEYS = ["r_id", "r_parent_id", "r_timestamp", "r_username", "r_contributor_id",
             "r_contributor_ip", "r_minor", "r_comment", "r_model", "r_format", "r_text_id",
             "r_text_bytes", "r_sha1"]


def flat_rows(page):
    title, ns, pid, revs = page
    if not revs:
        return [(title, ns, pid, 0) + (None,) * len(FLAT_KEYS)]
    return [(title, ns, pid, i + 1) + tuple(r[k] for k in FLAT_KEYS) for i, r in enumerate(revs)]


def split_tuples(body: str):
    """Tuples (a, b, raw_title, d) of a statement body, or None when the body
    is not exactly a comma-separated list of (int,int,'title',int)."""
    out, i, n = [], 0, len(body)

    def read_int(j):
        k = j
        if k < n and body[k] == "-":
            k += 1
        start = k
        while k < n and body[k].isdigit() and body[k].isascii():
            k += 1
        if k == start:
            raise ValueError
        return int(body[j:k]), k

    def expect(j, ch):
        if j >= n or body[j] != ch:
            raise ValueError
        return j + 1

    try:
        while True:
            i = expect(i, "(")
            a, i = read_int(i)
            i = expect(i, ",")
            b, i = read_int(i)
            i = expect(i, ",")
            i = expect(i, "'")
            start = i
            while True:
                if i >= n:
                    raise ValueError
                if body[i] == "\\":
                    if i + 1 >= n:
                        raise ValueError
                    i += 2
                    continue
                if body[i] == "'":
                    break
                i += 1
            raw = body[start:i]
            i += 1
            i = expect(i, ",")
            d, i = read_int(i)
            i = expect(i, ")")
            out.append((a, b, raw, d))
            if i == n:
                return out
            i = expect(i, ",")
    except ValueError:
        return None


def statements(lines):
    """(line_no, n_bad_bytes, body_or_None) per pagelinks statement line."""
    for line_no, raw in lines:
        text = raw.decode("utf-8", "ignore")
        bad = len(raw) - len(text.encode("utf-8"))
        if text.endswith("\r"):
            text = text[:-1]
        if not text.startswith(PREFIX):
            continue
        rest = text[len(PREFIX):]
        body = rest[:-1] if rest.endswith(";") else None
        yield line_no, bad, body


def lossless_title(raw: str) -> str:
    t = raw.replace("_", " ")
    out, i = [], 0
    while i < len(t):
        if t[i] == "\\" and i + 1 < len(t):
            out.append(t[i + 1])
            i += 2
        else:
            out.append(t[i])
            i += 1
    return "".join(out)

"""Find e-mail and IP addresses, card and phone numbers, disguised ones too.

The plain text is searched first. Then transducers rewrite disguises (look-alike
letters, spelled digits, "at" and "dot"), each keeping for every character the
piece of source text it stands for, and the rewritten text is searched again.
What that adds is reported at its place in the source text."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
_ALIKE = dict(zip("аеіјорсухѕԁһкмтвАВЕЅІЈКМНОРСТУХαορνικτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                  "aeijopcyxsdhkmtbABESIJKMHOPCTYXaopviktABEZHIKMNOPTYX", strict=True))
_ZERO_WIDTH = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_ODD = re.compile(f"[\u0370-\u052f\uff01-\uff5e\u2010-\u2015{_ZERO_WIDTH}]")
_DIGITS = {  # English, German, French, Spanish
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9", "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5",
    "sechs": "6", "sieben": "7", "acht": "8", "neun": "9", "zéro": "0", "un": "1", "deux": "2", "trois": "3",
    "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9", "cero": "0", "uno": "1", "dos": "2",
    "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9"}
_WORD = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + ")"
_SPELLED = re.compile(rf"\b(?:plus[ -]+)?{_WORD}(?:[ -]+(?:{_WORD}|[0-9]+)){{2,}}\b", re.IGNORECASE)
_PARTS = re.compile(r"[^\W\d_]+|[0-9]+")
# A disguise holds at most eight white spaces in a row, so that long runs of them take linear time.
_GAP, _SPACE = r"\s{0,8}", r"\s{1,8}"
_AT = rf"(?:{_GAP}[\[({{<]{_GAP}(?:at|@){_GAP}[\])}}>]{_GAP})"
_DOT = rf"(?:{_GAP}[\[({{<]{_GAP}(?:dot|\.){_GAP}[\])}}>]{_GAP}|{_SPACE}dot{_SPACE})"
_NAME = r"[A-Za-z0-9-]{1,63}"
_ADDRESS = re.compile(  # the disguise must be in brackets or spell both signs
    rf"(?:{_AT}|{_GAP}@{_GAP}){_NAME}(?:(?:{_DOT}|\.){_NAME})+|{_SPACE}at{_SPACE}{_NAME}(?:{_DOT}{_NAME})+", re.IGNORECASE)
_SIGNS = re.compile(rf"(?P<dot>{_DOT})|(?P<at>{_AT}|{_GAP}@{_GAP}|^{_SPACE}at{_SPACE})", re.IGNORECASE)
_LOCAL_DOT = re.compile(
    rf"(?<=[A-Za-z0-9]){_DOT}(?=(?:[A-Za-z0-9._%+-]{{1,64}}{_DOT}){{0,4}}[A-Za-z0-9._%+-]{{1,64}}@)", re.IGNORECASE)

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[Span]:
    """What stands in the text undisguised, by kind and place."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(c for c in m[0] if "0" <= c <= "9")
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


class _Rewritten:
    """A text with the source place of every character."""

    def __init__(self, text: str):
        self.text, self.begin, self.end = text, range(len(text)), range(1, len(text) + 1)
        self.changed = False

    def apply(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> None:
        text, begin, end, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b, put = *m.span(), new(m)
            if put == m[0]:
                continue
            text += [self.text[at:a], put]
            begin += [*self.begin[at:a], *[self.begin[a]] * len(put)]
            end += [*self.end[at:a], *[self.end[b - 1]] * len(put)]
            at = b
        if at:
            self.text = "".join([*text, self.text[at:]])
            self.begin, self.end = [*begin, *self.begin[at:]], [*end, *self.end[at:]]
            self.changed = True


def _usual(m: re.Match) -> str:
    c = m[0]
    if "\uff01" <= c <= "\uff5e":  # full-width forms of ASCII
        return chr(ord(c) - 0xFEE0)
    if "\u2010" <= c <= "\u2015":
        return "-"
    return "" if c in _ZERO_WIDTH else _ALIKE.get(c, c)


def _spelled(m: re.Match) -> str:
    return "".join("+" if p.lower() == "plus" else _DIGITS.get(p.lower(), p) for p in _PARTS.findall(m[0]))


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Further spans, found after undoing disguises and not inside a plain one."""
    source = _Rewritten(text)
    if not text.isascii():
        source.apply(_ODD, _usual)
    source.apply(_SPELLED, _spelled)
    source.apply(_ADDRESS, lambda m: _SIGNS.sub(lambda s: "." if s["dot"] else "@", m[0]))
    if "@" in source.text:
        source.apply(_LOCAL_DOT, lambda m: ".")
    if not source.changed:
        return []
    spans = [(kind, source.begin[a], source.end[b - 1]) for kind, a, b in plain_spans(source.text)]
    by_kind = {k: [(a, b) for kind, a, b in plain if kind == k] for k in KINDS}  # in order, without overlaps

    def known(kind: str, begin: int, end: int) -> bool:
        before = bisect_right(by_kind[kind], begin, key=lambda s: s[0])
        return before > 0 and end <= by_kind[kind][before - 1][1]

    return [s for s in spans if not known(*s)]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base, spans, n_disguised) for
    every row. Counts and base cover what stands undisguised; spans lists all as
    kind:start:end, in code points with the end excluded. Null texts hold none."""
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans", "n_disguised"]
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.int64()]

    def find(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                plain = plain_spans(text)
                more = disguised_spans(text, plain)
                rows.append((doc_id, *(sum(s[0] == k for s in plain) for k in KINDS),
                             _listed(plain), _listed(plain + more), len(more)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(names), types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string, n_disguised long")

"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Identifiers are found in the text as it stands and again after small transducers have
undone disguises: look-alike letters and digits of other scripts, spelled digits
("four one five"), and "at" and "dot" written out. Each rewrite remembers the source
characters it came from, so spans found behind a disguise point into the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = re.compile(r"[^0-9]")

#: Greek and Cyrillic letters that look like these Latin ones.
LOOKALIKES = dict(zip("АВЕКМНОРСТХІЈЅаеорсухіјѕԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧορν",
                      "ABEKMHOPCTXIJSaeopcyxijsdhABEZHIKMNOPTYXopv", strict=True))
#: Words for the digits 0 to 9.
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

_ANY_DIGIT = "|".join(DIGIT_WORDS)
_SPELLED = re.compile(rf"\b(?:{_ANY_DIGIT})(?:[ -](?:{_ANY_DIGIT}|[0-9]+))+\b", re.ASCII)
_DIGIT_WORD = re.compile(_ANY_DIGIT)
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_SAID_DOT = rf"(?:\s{{1,3}}dot\s{{1,3}}|{_OPEN}(?:dot|\.){_CLOSE})"
_SAID_AT = re.compile(rf"{_OPEN}(?:at|@){_CLOSE}|\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}{_SAID_DOT}[a-z0-9])")
_DOT = re.compile(_SAID_DOT)
_MARKS = re.compile(r"\bdot\b|[\[({<]\s{0,3}(?:at|@|\.)\s{0,3}[\])}>]")


def _plain_form(code: int) -> str | None:
    c = chr(code)
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    if 0xFF01 <= code <= 0xFF5E:  # full-width forms of ASCII
        return chr(code - 0xFEE0)
    digit = unicodedata.decimal(c, None) if code > 127 else None
    return None if digit is None else str(digit)


_PLAIN = {c: p for c in range(128, 0x1FBFA) if (p := _plain_form(c))}
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the identifiers in ``text`` as it stands, in order.

    Matches of one kind do not overlap; a match that fails its check is passed over."""
    found, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                last = m.end()
                found.append((start, 0, last))
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _DIGITS.sub("", m[0])) <= 19 and passes_luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """Disguised stretches of a lower-case text with their plain forms, in order."""
    out = [(w.start(), w.end(), str(DIGIT_WORDS.index(w[0])))
           for m in _SPELLED.finditer(text) for w in _DIGIT_WORD.finditer(text, m.start(), m.end())]
    if ("dot" in text or any(c in text for c in "[({<")) and _MARKS.search(text):
        out += [(m.start(), m.end(), "@") for m in _SAID_AT.finditer(text)]
        out += [(m.start(), m.end(), ".") for m in _DOT.finditer(text)]
    out.sort()
    return [x for i, x in enumerate(out) if not i or x[0] >= out[i - 1][1]]


def disguised_identifiers(text: str) -> list[tuple[int, int, int]]:
    """Identifiers that appear only once disguises are undone, as spans of ``text``."""
    plain = text if text.isascii() or not _BEYOND_LATIN.search(text) else text.translate(_PLAIN)
    # a dotted capital I would become two characters, which shifts all places after it
    changes = _rewrites("İ".join(part.lower() for part in plain.split("İ")))
    if plain == text and not changes:
        return []
    pieces, marks, at, size = [], [(0, 0)], 0, 0  # marks: (place in the plain text, place in the source)
    for start, end, to in changes:
        pieces += [plain[at:start], to]
        size += start - at
        marks += [(size, start), (size := size + len(to), end)]
        at = end
    pieces.append(plain[at:])
    starts = [m[0] for m in marks]

    def source(place: int) -> int:
        mark = marks[bisect_right(starts, place) - 1]
        return mark[1] + place - mark[0]

    out = []
    for start, kind, end in identifiers("".join(pieces)):
        a, b = source(start), source(end - 1) + 1
        inner = [c for c in changes if c[1] > a and c[0] < b]
        b = max([b, *(c[1] for c in inner if c[0] < b)])
        if inner or plain[a:b] != text[a:b]:
            out.append((a, kind, b))
    return out


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all identifiers: those in plain sight, and those
    behind a disguise that overlap none of the same kind."""
    base = identifiers(text)
    hidden = [h for h in disguised_identifiers(text)
              if not any(b[1] == h[1] and b[0] < h[2] and h[0] < b[2] for b in base)]
    both = sorted([(*b, False) for b in base] + [(*h, True) for h in hidden])
    return [(KINDS[k], s, e, d) for s, k, e, d in both]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every identifier of every text: ``doc_id`` and ``found``, an array of
    (kind, start, end, disguised) by start, then kind. Offsets count code points.

    A null text has none. Repeated rows are judged one by one; other columns are ignored."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "found": [
                [{"kind": k, "start": s, "end": e, "disguised": d} for k, s, e, d in personal_spans(t or "")]
                for t in b["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, found array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier replaced by its kind in brackets, as ``[email]``.

    Overlapping identifiers share the mark of the first. ``n_chars`` follows the new text."""
    def masked(text: str) -> str:
        out, at = [], 0
        for kind, start, end, _ in personal_spans(text):
            if start >= at:
                out += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    def rewrite(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in texts:
            yield pd.Series([None if t is None else masked(t) for t in s], dtype=object)

    out = docs.withColumn("text", F.pandas_udf(rewrite, "string")("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document.

    The counts and the digest cover identifiers in plain sight; ``spans`` also lists
    those behind a disguise, and ``n_disguised`` counts them."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    plain = F.filter("found", lambda x: ~x["disguised"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda x: x["disguised"])).cast("long").alias("n_disguised"))

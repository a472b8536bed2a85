"""Personal identifiers in documents, also where they are disguised.

E-mail addresses, IP addresses, card numbers and phone numbers are found in the
text as written.  Disguised ones are found in a normalised copy of the text:
look-alike letters and foreign digits become ASCII, invisible characters go,
"(at)", " at " and " dot " become signs, and runs of spelled digits become
numbers.  Each rewriting remembers where its output came from, so spans in the
copy map back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrowth.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Each of these can only begin where a run of digits begins, so no run is tried twice.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the Latin letters below them.
LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅοναΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTXIJSovaABEZHIKMNOPTYX")
#: Signs that stand for an ASCII sign, and white space other than the plain kinds.
SIGNS = {ord(a): b for b, many in {"-": "‐‑‒–—−", ".": "․。｡", "@": "﹫", " ": "\u00a0\u2007\u2009\u202f\u3000"}.items()
         for a in many}
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
DIGIT_WORDS = {w: str(d) for d, w in enumerate(
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"))} | {"plus": "+", "dot": "."}

_DIGIT = "(?:zero|one|two|three|four|five|six|seven|eight|nine)"
_SPELLED = rf"\b(?:plus[ -]+)?{_DIGIT}(?:[ -]+(?:dot[ -]+)?{_DIGIT}){{3,}}\b"
_REWRITES = re.compile(
    rf"(?P<spelled>{_SPELLED})|(?P<gone>[{INVISIBLE}]+)"
    r"|(?P<at>\s{0,3}[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}"
    r"|(?<=\w)\s{1,3}(?:at|@)\s{1,3}(?=[\w-]+(?:\s{1,3}dot\s|\s{0,3}[\[({<]\s{0,3}(?:dot|\.)|\s{0,3}\.\s{0,3}\w)))"
    r"|(?P<dot>\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}|(?<=\w)\s{1,3}dot\s{1,3}(?=\w))", re.I)
#: A host name after an "at", dotted or with its dots spelled; its last part is of letters only.
_HOST = re.compile(r"[\w-]+(?:(?:\s{1,3}dot\s{1,3}|\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}|\.)[\w-]+)+", re.I)
_LAST_WORD = re.compile(r"[\w.+-]+$")
#: Words that often stand before "at" and a host name, a place on the web, and are no mailboxes.
NO_MAILBOXES = frozenset(
    "look looks looked looking see seen find found visit read more available here there us me him her it them this that "
    "is are was were be been live lives online hosted sold buy order shop register sign signed apply book watch listen "
    "published posted appeared appears article articles story page site website home information details store works "
    "worked working job editor reporter writer met meet stood stayed arrived began ended and or only even not up out back free".split())
_FOREIGN = re.compile(r"[^\x00-ſ]|[\u00a0\u00ad]")
_SPELLED_ONLY = re.compile(_SPELLED, re.I)
#: What every rewriting of an "at" or a "dot" holds.
_AT = re.compile(r"[\[({<]\s{0,3}(?:at|@|dot|\.)\s{0,3}[\])}>]|\s(?:dot|@)\s|\sat\s{1,3}[\w-]++\s{0,3}\.\s{0,3}\w",
                 re.I)


class _ToAscii(dict):
    """Character table for ``str.translate``: one character for one, worked out when first met."""

    def __missing__(self, code: int) -> int | str:
        c = chr(code)
        if code < 0x180:
            to = SIGNS.get(code, code)
        elif 0xFF01 <= code <= 0xFF5E:  # full-width forms of ASCII
            to = code - 0xFEE0
        elif unicodedata.decimal(c, None) is not None:
            to = str(unicodedata.decimal(c))
        else:
            to = SIGNS.get(code, LOOK_ALIKES.get(code, code))
        self[code] = to
        return to


_TO_ASCII = _ToAscii()


def luhn(digits: str) -> bool:
    """Whether the last digit is the number's check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the identifiers as written, leftmost first within each kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            found.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append((*m.span(), "phone"))
    return found


def is_address(text: str, start: int, end: int) -> bool:
    """Whether an "at" or a spaced "@" from ``start`` to ``end`` can stand between a mailbox and its host.

    Prices, times and rates follow an "at" too, but no host ends in digits.
    """
    host = _HOST.match(text, end)
    labels = re.split(r"[^\w-]+(?:dot\W+)?|\s+dot\s+", host[0], flags=re.I) if host else []
    if not labels or not re.fullmatch("[^\\W\\d_]{2,}", labels[-1]) or any(p.isdigit() for p in labels):
        return False
    word = _LAST_WORD.search(text, max(0, start - 64), start)
    spelled = "@" in text[start:end] or re.search(r"\s|[\[({<]", host[0])
    return bool(word) and (bool(spelled) or word[0].lower() not in NO_MAILBOXES)


def normalise(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text without disguises, and where its pieces came from.

    A piece is (start in the copy, start in the source, length in the source of
    a rewritten piece, or -1 for one that was copied character by character).
    """
    ascii_text = text.translate(_TO_ASCII)
    out, pieces, size, done = [], [], 0, 0

    def add(piece: str, source: int, length: int) -> None:
        nonlocal size
        if piece:
            out.append(piece)
            pieces.append((size, source, length))
            size += len(piece)

    for m in _REWRITES.finditer(ascii_text):
        if m["at"] and m["at"].strip()[0] in "aA@" and not is_address(ascii_text, m.start(), m.end()):
            continue
        add(ascii_text[done:m.start()], done, -1)
        if m["spelled"]:
            for w in re.finditer("[a-z]+", m[0], re.I):
                add(DIGIT_WORDS[w[0].lower()], m.start() + w.start(), len(w[0]))
        elif not m["gone"]:
            add("@" if m["at"] else ".", m.start(), m.end() - m.start())
        done = m.end()
    add(ascii_text[done:], done, -1)
    return "".join(out), pieces


def disguised_spans(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans in the source of identifiers that only the normalised text shows."""
    if not (_FOREIGN.search(text) or _AT.search(text) or _SPELLED_ONLY.search(text)):
        return []
    copy, pieces = normalise(text)
    starts = [p[0] for p in pieces]
    taken = sorted((s, e) for s, e, _ in plain)

    def source(position: int, after: bool) -> int:
        begin, at, length = pieces[bisect_right(starts, position) - 1]
        return at + position - begin + after if length < 0 else at + length * after

    found = []
    for s, e, kind in plain_spans(copy):
        start, end = source(s, False), source(e - 1, True)
        i = bisect_right(taken, (end, -1))
        if not any(b > start for _, b in taken[max(0, i - 4):i]):
            found.append((start, end, kind))
    return found


def span_list(spans: list[tuple[int, int, str]]) -> str:
    """``kind:start:end`` by start, then kind, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1])))


def find_identifiers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Identifiers of every document.

    Returns the id; ``n_email, n_ip, n_card, n_phone``, the identifiers as
    written; ``plain_spans``, their places; ``spans``, those and the disguised
    ones; ``n_disguised``.  Places are ``kind:start:end`` in characters, the
    end exclusive.  Missing and empty texts have none.  Repeated rows are
    kept; other columns are not read.
    """
    def scan(text: str | None) -> tuple:
        plain = plain_spans(text or "")
        more = disguised_spans(text or "", plain)
        return (*(sum(k == kind for _, _, k in plain) for kind in KINDS),
                span_list(plain), span_list(plain + more), len(more))

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, plain_spans string, spans string, "
                  "n_disguised long")
    def identifiers(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=[
            "n_email", "n_ip", "n_card", "n_phone", "plain_spans", "spans", "n_disguised"])

    return (docs.select(F.col(id_column), identifiers(F.col(text_column)).alias("found"))
            .select(id_column, "found.*"))


def document_identifiers(spark: SparkSession, location: str) -> DataFrame:
    """Identifiers of every row of ``documents``, with a digest of the places of those as written."""
    return (find_identifiers(read_table(spark, location, "documents"))
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                    F.sha2("plain_spans", 256).alias("base_sha256"), "spans", "n_disguised"))

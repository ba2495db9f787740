"""Personal data in text, also where it is disguised, with exact source offsets.

Plain emails, IP addresses, card and phone numbers are found by pattern. Texts
that show signs of a disguise then pass through transducers that undo look-alike
characters, spelled digits and written-out at and dot signs. Each output character
remembers where it came from, so what the patterns find in the normalised text is
mapped back to a span of the original.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

# A match never starts inside a run of digits, so looking behind only saves work.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo"))
#: Full-width forms stand a fixed distance from ASCII.
_SAME = str.maketrans(_LOOKALIKES | {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)})
_ODD = re.compile("[" + "".join(_LOOKALIKES) + "！-～]")
_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_SPELLED = re.compile(r"(?:\+\x20?)?\b(?:(?:%s)\b[\x20,.-]*){7,}" % "|".join(_DIGITS), re.I)
_DIGIT = re.compile(r"[A-Za-z]+")
_AT = r"(?:\x20?[\[({<]\x20?(?:at|@)\x20?[\])}>]\x20?|\x20+at\x20+|\x20*@\x20*)"
_DOT = r"(?:\x20?[\[({<]\x20?(?:dot|\.)\x20?[\])}>]\x20?|\x20+dot\x20+|\.)"
#: An address starts where its chain of words does, so a long one is gone through once.
_WRITTEN = re.compile(rf"(?<![A-Za-z0-9_%+-])(?<![A-Za-z0-9_%+-]\.)[A-Za-z0-9_%+-]++(?:{_DOT}[A-Za-z0-9_%+-]++)*{_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)*{_DOT}[A-Za-z]{{2,}}\b", re.I)
_SIGNS = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})", re.I)
#: Any disguised email has one of these; whether a match is one depends on its own signs.
_HINT = re.compile(r"\bdot\b|[\[({<]\x20?(?:at|@|dot|\.)\x20?[\])}>]|\x20@|@\x20", re.I)
_BRACKETS = frozenset("[({<")
#: 'look at the dot there' has both words and is no address.
_PROSE = re.compile(r"(?:the|an?|this|that|these|those|each|every|my|your|his|her|its|our|their)\x20", re.I)


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            yield start, last


def _addresses(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            yield match.span()


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            yield match.span()


def _phones(text: str) -> Iterator[Span]:
    for match in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
            yield match.span()


_FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (_emails, _addresses, _cards, _phones)))


class Traced:
    """A text being rewritten, with the source span of each character."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace each (start, end) by a text of at most a character per edit."""
        text, starts, ends, at = [], [], [], 0
        for begin, end, new in edits:
            text += [self.text[at:begin], new]
            starts += [*self.starts[at:begin], *[self.starts[begin]] * len(new)]
            ends += [*self.ends[at:begin], *[self.ends[end - 1]] * len(new)]
            at = end
        self.text = "".join([*text, self.text[at:]])
        self.starts, self.ends = [*starts, *self.starts[at:]], [*ends, *self.ends[at:]]


def _digits(run: re.Match) -> Iterator[tuple[int, int, str]]:
    """Edits that turn a run of spelled digits into an international number."""
    words = list(_DIGIT.finditer(run[0]))
    for i, word in enumerate(words):
        start = word.start() if i else 0
        end = words[i + 1].start() if i + 1 < len(words) else word.end()
        yield run.start() + start, run.start() + end, "+" * (not i) + _DIGITS[word[0].lower()]


def _written(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits that put in the at and dot signs of written-out emails. A plain 'at'
    may be prose, so it needs a bracketed sign or a written dot after it."""
    start = 0
    while found := _WRITTEN.search(text, start):
        signs = list(_SIGNS.finditer(text, found.start(), found.end()))
        at = next(i for i, sign in enumerate(signs) if sign["at"])
        sure = "@" in signs[at][0] or any(not _BRACKETS.isdisjoint(sign[0]) for sign in signs)
        dotted = any("dot" in sign[0].lower() for sign in signs[at + 1:])
        if sure or dotted and not _PROSE.match(text, signs[at].end()):
            yield from ((*sign.span(), "@" if sign["at"] else ".") for sign in signs)
            start = found.end()
        else:
            start = signs[at].end()


def undisguised(text: str) -> Traced | None:
    """The text with disguises undone, or None if it shows no sign of any."""
    odd = not text.isascii() and _ODD.search(text)
    plain = text.translate(_SAME) if odd else text
    lower = plain.lower()
    written = _HINT.search(plain) if "dot" in lower or "@" in plain or "at" in lower else None
    spelled = _SPELLED.search(plain) if sum(map(lower.count, _DIGITS)) >= 7 else None
    if not (odd or written or spelled):
        return None
    traced = Traced(plain)
    if spelled:
        traced.rewrite([edit for run in _SPELLED.finditer(traced.text) for edit in _digits(run)])
    if written:
        traced.rewrite(list(_written(traced.text)))
    return traced


def find_spans(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain spans by kind, and the disguised ones that don't touch them."""
    plain = {kind: list(find(text)) for kind, find in _FINDERS.items()}
    touches = lambda span, others: (i := bisect_left(others, (span[1],))) and others[i - 1][1] > span[0]
    added: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if traced := undisguised(text):
        for kind, find in _FINDERS.items():
            for begin, end in find(traced.text):
                span = traced.starts[begin], traced.ends[end - 1]
                if not touches(span, plain[kind]):
                    added[kind].append(span)
    return plain, added


def _joined(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            plain, added = find_spans(text.as_py() or "")
            rows.append((*(len(plain[kind]) for kind in KINDS), hashlib.sha256(_joined(plain).encode()).hexdigest(),
                         _joined({kind: plain[kind] + added[kind] for kind in KINDS}), sum(map(len, added.values()))))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                         ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_disguised"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document holds emails, IP addresses, card and phone numbers.

    Returns (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    n_disguised), one row per input row. Counts and digest are of the plain spans;
    ``spans`` lists these and the disguised ones as kind:start:end in code points,
    by kind, then start. A null text has none.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _spans, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long")

"""Personal data in texts, also where it is disguised.

Emails, IP addresses, card and phone numbers are found in the text as it
stands. Then transducers rewrite disguises into plain characters: look-alike
and full-width characters, invisible characters, spelled digits ("four one
five"), and spelled signs ("name [at] host [dot] org"). Each rewriting keeps a
map of offsets, so what is found in the rewritten text is reported at its
place in the source.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventflow.llm.frames import fields, fresh_name

KINDS = ("email", "ip", "card", "phone")

_AT_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A match can only begin where a run of digits begins, which the look-behind says.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, str]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with a host after it and at least one local character before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _AT_HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(int(d) // 5 + 2 * int(d) % 10 for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def plain_spans(text: str) -> list[Span]:
    """Personal data written plainly: ``(start, end, kind)`` by start, then by kind as listed."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for match in _IP.finditer(text):
        if all(_is_byte(part) for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append((*match.span(), "card"))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


class Rewritten:
    """A text after replacements, with the way back to the source's offsets."""

    def __init__(self, source: str, edits: list[tuple[int, int, str]]):
        pieces, self.outs, self.ins, self.changed = [], [], [], []
        at = size = 0
        for start, end, new in [*edits, (len(source), len(source), "")]:
            for piece, begin, edited in ((source[at:start], at, False), (new, start, True)):
                if piece:
                    pieces.append(piece)
                    self.outs.append(size)
                    self.ins.append((begin, end))
                    self.changed.append(edited)
                    size += len(piece)
            at = end
        self.text = "".join(pieces)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """The source's characters that the rewritten span comes from."""
        first, last = bisect.bisect_right(self.outs, start) - 1, bisect.bisect_right(self.outs, end - 1) - 1
        begin = self.ins[first][0] + (0 if self.changed[first] else start - self.outs[first])
        stop = self.ins[last][1] if self.changed[last] else self.ins[last][0] + end - self.outs[last]
        return begin, stop


#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТХҮаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα",
        "ABESIJKMHOPCTXYaesijopcyxdqwABEZHIKMNOPTYXoa",
        strict=True,
    )
)
_INVISIBLE = "­​‌‍‎‏⁠﻿"
_FOREIGN = re.compile(
    f"[{''.join(LOOK_ALIKES)}{_INVISIBLE}‐-―․①-⒛！-～﹒﹫٠-٩۰-۹०-९\U0001d400-\U0001d7ff]"
)


def _plain_character(match: re.Match) -> str:
    """The ASCII character that a look-alike stands for; itself if there is none."""
    char = match[0]
    if char in _INVISIBLE:
        return ""
    if "‐" <= char <= "―":
        return "-"
    if unicodedata.decimal(char, None) is not None:
        return str(unicodedata.decimal(char))
    plain = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
    return plain if len(plain) == 1 and plain.isascii() else char


DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = rf"(?:{'|'.join(DIGIT_WORDS)}|[0-9]+)"
_SPELLED = re.compile(rf"(?i)(?<![A-Za-z0-9])(?:\+ ?|plus )?{_DIGIT}(?:(?:[ ,-]{{1,2}}| (?:dot|point) ){_DIGIT}){{2,}}(?![A-Za-z0-9])")
_SPELLED_PART = re.compile(r"(?i)[a-z]+|[0-9+]+")
_SIGNS = {"dot": ".", "point": ".", "plus": "+"}
_BRACKETED = re.compile(r"(?i)\s*[\[({<]\s*(at|dot)\s*[\])}>]\s*")
_NAME, _HOST = r"[a-z0-9](?:[a-z0-9._%+-]*[a-z0-9])?(?: dot [a-z0-9]+)*", r"[a-z0-9-]+(?: dot [a-z0-9-]+)+"
_BARE_ADDRESS = re.compile(rf"(?i)(?<![a-z0-9])({_NAME}) at ({_HOST})")
_BARE_DOTS = re.compile(rf"(?i)(?<=[a-z0-9]@){_HOST}|(?<![a-z0-9])[0-9]+(?: dot [0-9]+){{3}}(?![a-z0-9])")
_DOT = re.compile(r"(?i) dot ")
_SPACED_AT = re.compile(r"(?i)(?<=[a-z0-9])( ?@ ?)(?=[a-z0-9-]+ ?\.)")


def _spelled_number(match: re.Match) -> str:
    words = _SPELLED_PART.findall(match[0].lower())
    if not any(word in DIGIT_WORDS for word in words):
        return match[0]
    return "".join(DIGIT_WORDS.get(word) or _SIGNS.get(word, word) for word in words)


def _sign(match: re.Match) -> str:
    return "." if match[1].strip().lower() == "dot" else "@"


def _address(match: re.Match) -> str:
    """An address written with bare words, which prose also has: "look at this dot com".

    So something else must speak for it: a name with a digit, dot or other
    mark in it, a host of three parts or more, or "mail" shortly before.
    """
    name, host = _DOT.sub(".", match[1]), _DOT.sub(".", match[2])
    told = "mail" in match.string[max(0, match.start() - 30) : match.start()].lower()
    return f"{name}@{host}" if told or not name.isalpha() or host.count(".") > 1 else match[0]


def _dotted(match: re.Match) -> str:
    return _DOT.sub(".", match[0])


def _transducers(text: str) -> Iterator[tuple[re.Pattern, object]]:
    """The rewritings that this text may need; a few plain searches rule most out."""
    if not text.isascii():
        yield _FOREIGN, _plain_character
    yield from ((_SPELLED, _spelled_number), (_BRACKETED, _sign), (_BARE_ADDRESS, _address), (_BARE_DOTS, _dotted), (_SPACED_AT, _sign))


def _may_apply(pattern: re.Pattern, text: str, lower: str) -> bool:
    if pattern is _SPELLED:
        return any(word in lower for word in DIGIT_WORDS)
    if pattern is _BARE_ADDRESS or pattern is _BARE_DOTS:
        return " dot " in lower
    if pattern is _SPACED_AT:
        return " @" in text or "@ " in text
    if pattern is _BRACKETED:
        return "at" in lower and any(mark in text for mark in "[({<") or "dot" in lower
    return True


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Personal data that only shows after rewriting, at its place in ``text``; never inside a known span of its kind."""
    steps, current = [], text
    for pattern, new in _transducers(text):
        if not _may_apply(pattern, current, current.lower()):
            continue
        edits = [(*m.span(), plain) for m in pattern.finditer(current) if (plain := new(m)) != m[0]]
        if edits:
            steps.append(Rewritten(current, edits))
            current = steps[-1].text
    if not steps:
        return []
    # Spans of one kind never overlap and stay in order, so only a neighbour can hold a new one.
    found, last = [], {}
    plain = {kind: [span[:2] for span in known if span[2] == kind] for kind in KINDS}
    for start, end, kind in plain_spans(current):
        for step in reversed(steps):
            start, end = step.source_span(start, end)
        at = bisect.bisect_right(plain[kind], (start, len(text))) - 1
        around = max(plain[kind][at][1] if at >= 0 else 0, last.get(kind, 0))
        if end > around:
            found.append((start, end, kind))
            last[kind] = end
    return found


def as_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


FINDINGS = fields(
    n_email=LongType(),
    n_ip=LongType(),
    n_card=LongType(),
    n_phone=LongType(),
    base_sha256=StringType(),
    spans=StringType(),
    n_disguised=LongType(),
    clean_text=StringType(),
)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind in capitals."""
    pieces, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            pieces += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def _findings(text: str | None) -> dict:
    text = text or ""
    plain = plain_spans(text)
    hidden = disguised_spans(text, plain)
    spans = sorted(plain + hidden, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))
    counts = {f"n_{kind}": sum(span[2] == kind for span in plain) for kind in KINDS}
    digest = hashlib.sha256(as_text(plain).encode()).hexdigest()
    return counts | {"base_sha256": digest, "spans": as_text(spans), "n_disguised": len(hidden), "clean_text": redact(text, spans) if spans else None}


def find_personal_data(docs: DataFrame, text: str = "text", findings: tuple[str, ...] = tuple(FINDINGS.names), into: str = "personal") -> DataFrame:
    """``docs`` with a struct column ``into``, or the chosen ``findings`` in it.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what is written
    plainly and ``base_sha256`` is the digest of those spans; ``n_disguised``
    counts the rest; ``spans`` lists all; ``clean_text`` is the text with
    every span replaced, null where nothing was found. Offsets count
    characters from 0, ends excluded. A null text is empty. An existing
    column ``into`` is replaced.
    """
    docs = docs.drop(into)
    own = StructType([FINDINGS[name] for name in findings])
    arrow = to_arrow_schema(own)
    schema = StructType([*docs.schema.fields, StructField(into, own)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            for first in range(0, max(1, len(texts)), 500):
                part = batch.slice(first, 500)
                rows = [_findings(t) for t in texts.slice(first, 500).to_pylist()]
                found = pa.array([{name: row[name] for name in findings} for row in rows], pa.struct(arrow))
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, into])

    return docs.mapInArrow(run, schema)


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``n_chars`` brought up to date."""
    personal = fresh_name(docs, "personal")
    found = find_personal_data(docs, findings=("clean_text",), into=personal)
    clean_text = F.col(personal).getField("clean_text")
    new = {"text": F.coalesce(clean_text, "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(clean_text.isNotNull(), F.char_length(clean_text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumns(new).select(*docs.columns)

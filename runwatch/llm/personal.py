"""Personal data in texts, disguised identifiers included, at their places in the source text."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame

from runwatch.llm.spans import Span, digest, joined
from runwatch.llm.tables import map_arrow

KINDS = ("email", "ip", "card", "phone")

# No pattern looks at a run of characters more than a few times, however long it is.
_LOCAL = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters of other scripts that look like these Latin ones.
_LOOKALIKES = {
    "a": "\N{CYRILLIC SMALL LETTER A}\N{GREEK SMALL LETTER ALPHA}", "c": "\N{CYRILLIC SMALL LETTER ES}",
    "e": "\N{CYRILLIC SMALL LETTER IE}", "i": "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}\N{GREEK SMALL LETTER IOTA}",
    "j": "\N{CYRILLIC SMALL LETTER JE}", "o": "\N{CYRILLIC SMALL LETTER O}\N{GREEK SMALL LETTER OMICRON}",
    "p": "\N{CYRILLIC SMALL LETTER ER}\N{GREEK SMALL LETTER RHO}", "s": "\N{CYRILLIC SMALL LETTER DZE}",
    "v": "\N{GREEK SMALL LETTER NU}", "x": "\N{CYRILLIC SMALL LETTER HA}", "y": "\N{CYRILLIC SMALL LETTER U}",
}
_PLAIN = {c: latin for latin, like in _LOOKALIKES.items() for c in like} | {c.upper(): latin.upper() for latin, like in _LOOKALIKES.items() for c in like}
_DIGITS = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}

_LABEL = r"[A-Za-z0-9-]++"
_BRACKETED = r"(?<!\s)\s*+[\[({{<]\s*(?:{})\s*[\])}}>]\s*"
_DOT = rf"(?:{_BRACKETED.format('dot|[.]')}|(?<!\s)\s++dot\s++)"
_AT = rf"{_BRACKETED.format('at|@')}(?={_LABEL}(?:[.]|{_DOT}))|(?<!\s)\s++at\s++(?={_LABEL}{_DOT}(?!dot\b){_LABEL})"
_SPELLED = rf"\b(?:{'|'.join(_DIGITS)})\b"
_STEPS = (
    (re.compile(_AT, re.IGNORECASE), lambda m: "@"),
    (re.compile(rf"(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9])", re.IGNORECASE), lambda m: "."),
    (re.compile(rf"\bplus\s++(?={_SPELLED}|[0-9])", re.IGNORECASE), lambda m: "+"),
    (re.compile(rf"{_SPELLED}(?:[\s,-]++(?=(?:{_SPELLED}|[0-9]\b)))?", re.IGNORECASE), lambda m: _DIGITS[re.match("[a-z]+", m[0].lower())[0]]),
)
# What at least one of the steps needs to change a text.
_HINT = re.compile(rf"\b(?:dot|{'|'.join(_DIGITS)})\b|\bplus\s+[0-9]|[\[({{<]\s*(?:at|@|[.])\s*[\])}}>]", re.IGNORECASE)
_BEYOND_LATIN = re.compile("[^\\x00-ɏ]")


def _luhn(number: str) -> bool:
    values = [int(d) for d in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find(text: str) -> list[Span]:
    """Identifiers as they are usually written; per kind leftmost first, without overlaps."""
    found = []
    free = 0  # what comes before belongs to an address or lies before another @
    while (at := text.find("@", free)) >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, domain.end()))
            free = domain.end()
    if "." in text:
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(number := _digits(m[0])) <= 19 and _luhn(number):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def _character(c: str) -> str:
    """What a single character stands for: its Latin lookalike, its plain form if wide, or nothing if invisible."""
    if c in _PLAIN:
        return _PLAIN[c]
    if c < "ɐ":
        return c
    if unicodedata.category(c) == "Cf":
        return ""
    if unicodedata.category(c) == "Nd":
        return str(unicodedata.digit(c))
    plain = unicodedata.normalize("NFKC", c)
    return plain if len(plain) == 1 and plain.isascii() else c


class Rewritten:
    """A text after some rewriting, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.start = text, list(range(len(text)))
        if _BEYOND_LATIN.search(text):
            kept = [(p, i) for i, c in enumerate(text) if (p := _character(c))]
            self.text = "".join(p for p, _ in kept)
            self.start = [i for _, i in kept]
        self.end = [i + 1 for i in self.start]

    def apply(self, pattern: re.Pattern, replacement) -> None:
        parts, start, end, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = replacement(m)
            parts += [self.text[at : m.start()], new]
            start += self.start[at : m.start()] + [self.start[m.start()]] * len(new)
            end += self.end[at : m.start()] + [self.end[m.end() - 1]] * len(new)
            at = m.end()
        if parts:
            self.text = "".join(parts) + self.text[at:]
            self.start, self.end = start + self.start[at:], end + self.end[at:]


def disguised(text: str, base: list[Span]) -> list[Span]:
    """Identifiers that show only after undoing disguises, those that reach beyond a span of ``base`` included."""
    if not _HINT.search(text) and not _BEYOND_LATIN.search(text):
        return []
    plain = Rewritten(text)
    for pattern, replacement in _STEPS:
        plain.apply(pattern, replacement)
    if plain.text == text:
        return []
    found = [(kind, plain.start[a], plain.end[b - 1]) for kind, a, b in find(plain.text)]
    return [s for s in found if not any(a <= s[1] and s[2] <= b for _, a, b in base)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text in batch["text"]:
            text = text.as_py() or ""
            base = find(text)
            n = Counter(kind for kind, _, _ in base)
            spans = joined(base, KINDS)
            more = disguised(text, base)
            out.append((*(n[k] for k in KINDS), digest(spans), joined(base + more, KINDS) if more else spans, len(more)))
        columns = list(zip(*out)) or [()] * 7
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
        yield pa.record_batch([batch["doc_id"], *map(pa.array, columns, kinds)],
                              names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each text of (doc_id, text).

    Lookalike letters, wide and foreign digits, invisible characters, spelled
    digits and written-out at and dot are undone in a copy of the text that
    remembers where each character came from, so disguised identifiers are
    reported at their place in the source.  One that is plainly written in part
    is reported whole, beside its plain part.  Null texts are empty.

    Returns per row: doc_id, n_email, n_ip, n_card, n_phone and base_sha256
    (plainly written ones), spans (all) and n_disguised.
    """
    return map_arrow(docs.select("doc_id", "text"), _scan,
                     "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long")

"""Spans of characters found in texts, as jobs report them."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

Span = tuple[str, int, int]  # kind, start, end (exclusive), in code points


def joined(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of all spans by start, then in the order of ``kinds``, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()

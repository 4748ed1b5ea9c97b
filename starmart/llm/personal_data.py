"""Personal data in texts, found by anchors and expanded by small parsers.

One Aho-Corasick pass marks the characters that every identifier must contain:
at-signs, URL schemes, plus signs, digits and account cues. A parser per kind
then reads the surroundings of a mark, sets the exact borders and validates.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.spans import SPANS, Span, spans_array

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/?#@:]+(?::[^\s/?#@]*)?)@[A-Za-z0-9]")
_IBAN = re.compile(r"IBAN[ :]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for mark, parser in (("@", "@"), ("+", "+"), ("://", ":"), ("IBAN", "I"), *((d, "0") for d in "0123456789")):
        automaton.add_word(mark, (parser, len(mark)))
    automaton.make_automaton()
    return automaton


def _passes_luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _is_iban(number: str) -> bool:
    turned = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def personal_spans(text: str | None, automaton: ahocorasick.Automaton) -> list[Span]:
    """``(kind, start, end)`` in characters, by kind in the order of KINDS, then start.

    Matches of one kind never overlap: the leftmost is taken, and text inside a
    match that fails validation is not tried again for that kind.
    """
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where each kind may start again

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, (parser, length) in automaton.iter(text or ""):
        at = last - length + 1
        if parser == "@":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                take("email", start, m.end())
        elif parser == "0":
            if at >= free["ip"]:
                if m := _ADDRESS.match(text, at):
                    parts = (part.lstrip("0") or "0" for part in m[0].split("."))
                    take("ip", at, m.end(), all(len(part) < 4 and int(part) <= 255 for part in parts))
                else:
                    free["ip"] = _DIGITS.match(text, at).end()
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 16 <= len(digits) <= 19 and _passes_luhn(digits))
        elif parser == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 8 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif parser == ":":
            if m := _LOGIN.match(text, at):
                take("login", m.start(1), m.end(1))
        elif m := _IBAN.match(text, at):
            take("iban", m.start(1), m.end(1), _is_iban(m[1].replace(" ", "")))
    return [span for kind in KINDS for span in found[kind]]


def masked(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    if not spans:
        return text
    merged: list[list] = []
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([kind, start, end])
    parts, at = [], 0
    for kind, start, end in merged:
        parts += [text[at:start], f"[{kind.upper()}]"]
        at = end
    return "".join([*parts, text[at:]])


def find_personal_data(text: Column) -> Column:
    """Spans of personal data in each text as ``array<struct<kind, start, end>>``.

    Positions count characters (code points), the end exclusive. NULL and empty
    texts have none.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        automaton = _anchors()
        return spans_array([personal_spans(text.as_py(), automaton) for text in texts])

    return spans(text)


def mask_personal_data(text: Column) -> Column:
    """Each text with personal data replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` and so on; NULL stays."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        automaton = _anchors()
        rows = (text.as_py() for text in texts)
        return pa.array([masked(text, personal_spans(text, automaton)) for text in rows], pa.string())

    return mask(text)


"""Personal data in text: patterns propose spans, checksums confirm, context scores.

Kinds: ``email``, ``ip``, ``card`` (Luhn), ``phone`` and ``iban`` (mod 97).
Spans are code-point offsets, end exclusive; matches of one kind never
overlap.  NULL and empty texts hold no spans; repeated rows are each scanned.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import count_kind, joined_spans, map_texts

KINDS = ("email", "ip", "card", "phone", "iban")
# Prior confidence of a confirmed span, and words nearby that raise it.
PRIOR = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.5, "iban": 0.9}
CONTEXT = {
    "email": ("mail", "contact", "write", "correo", "schreib"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "visa", "credit", "pay", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "contact"),
    "iban": ("iban", "bank", "account", "konto", "compte", "cuenta"),
}
_CONTEXT_CHARS = 40

# The domain half of an address; the half before @ is read backwards from it,
# which keeps long unbroken strings linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NOT_DIGITS = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether a digit string ends in its Luhn check digit."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def passes_mod97(code: str) -> bool:
    """Whether an account number's check digits fit (ISO 13616)."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or "0") <= 255


def _emails(text: str):
    free = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            free = match.end()
            yield start, free


def _cards(text: str):
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _NOT_DIGITS.sub("", match[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield match.span()


def _ibans(text: str):
    for match in _IBAN.finditer(text):
        # A following upper-case word may have been taken along: give back whole groups.
        end = match.end()
        while end - match.start() >= 15:
            if passes_mod97(text[match.start():end].replace(" ", "")):
                yield match.start(), end
                break
            end = text.rfind(" ", match.start(), end)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind as listed in ``KINDS``, then start."""
    if not text:
        return []
    found = []
    if "@" in text:
        found += [("email", *span) for span in _emails(text)]
    if "." in text:
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(_is_octet(part) for part in m.groups())]
    found += [("card", *span) for span in _cards(text)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    found += [("iban", *span) for span in _ibans(text)]
    return [(kind, start, end, _score(text, kind, start, end)) for kind, start, end in found]


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = (text[max(0, start - _CONTEXT_CHARS):start] + " "
            + text[end:end + _CONTEXT_CHARS]).lower()
    return PRIOR[kind] + (1 - PRIOR[kind]) / 2 * any(word in near for word in CONTEXT[kind])


def find_personal_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row: the key and ``entities``, an array of kind, start, end and score."""
    return map_texts(docs, [key], "text",
                     "entities array<struct<kind:string,start:int,end:int,score:double>>",
                     lambda: lambda text: ([dict(zip(("kind", "start", "end", "score"), span))
                                            for span in find_spans(text)],))


def span_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the plain pattern spans and all spans as text."""
    entities = F.col("entities")
    plain = F.filter(entities, lambda e: e["kind"] != "iban")
    counts = [count_kind("entities", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(key, *counts[:4], F.sha2(joined_spans(plain), 256).alias("base_sha256"),
                        joined_spans(entities).alias("spans"), counts[4],
                        F.array_max(F.transform(entities, lambda e: e["score"])).alias("max_score"))

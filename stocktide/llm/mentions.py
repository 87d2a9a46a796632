"""Extract PII and other identifier-like strings from text, along with their surrounding context."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column

from stocktide.llm.batches import apply_text_kernel

KINDS = ("email", "ip", "card", "phone")

_SPAN = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_MENTION = pa.struct(_SPAN | {"value": pa.int64(), "patterns": pa.list_(pa.string())})
_RETURN_TYPE = "array<struct<kind: string, start: int, end: int, value: long, patterns: array<string>>>"


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def _is_ip(text: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


# Regex and validator for each kind. (*SKIP) does not affect the matches: it prevents retrying a failed run from each
# of its characters, which would take quadratic time.
_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9]+)+"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}

# A compound token is words joined by punctuation or a spelled-out "(at)" or "(dot)", or a sequence of digit groups.
# A run of twelve or more digits is treated as a standalone number rather than a group.
_DIGIT_GROUP_SEPARATOR = r"(?<=\d)(?<!\d{12})[ ()]{1,2}(?=\d)(?!\d{12})"
_COMPOUND = regex.compile(
    rf"(?:[+(](?=\d))?\w++(?:(?:[-./@]| ?[(\[](?:at|dot)[)\]] ?|{_DIGIT_GROUP_SEPARATOR})\w++)*+",
    regex.IGNORECASE,
)
_AT_SIGN = r"@|[(\[][aA][tT][)\]]"
_LEAST_DIGITS, _LEAST_CHARS = 4, 6

_TOKEN = regex.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARS = 64


def mentions(text: Column | str) -> Column:
    """Extract all mentions in a full text as an array of structs. ``start`` and ``end`` (exclusive) count code points.

    A mention validated as an email address, IP address, card number or phone number gets that ``kind``. Any other
    compound token with an at sign or several digits is a candidate with a null kind. ``value`` is a hash of the
    identifier, and ``patterns`` lists its context patterns, with ``_`` as its placeholder. An identifier that matches
    a kind in isolation also gets a shape pattern, such as ``<+0 000 000 0000>``.
    """
    return apply_text_kernel(_extract_mentions, _RETURN_TYPE, text)


def identifier_value(identifier: Column | str) -> Column:
    """Hash an identifier to the ``value`` used by ``mentions``, ignoring case, spaces, parentheses, plus and minus."""
    return apply_text_kernel(
        lambda texts: pa.array(map(_hash_identifier, texts.to_pylist()), pa.int64()),
        "long",
        identifier,
    )


def _extract_mentions(texts: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, f"[0-9]|{_AT_SIGN}").to_pylist()
    extracted = (
        list(_read(text.as_py())) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    )
    return pa.array(extracted, pa.list_(_MENTION))


def _read(text: str) -> Iterator[tuple]:
    validated_spans = []
    for kind, (pattern, is_valid) in _RULES.items():
        for match in pattern.finditer(text) if kind != "email" or "@" in text else ():
            if is_valid(match[0]):
                validated_spans.append(match.span())
                yield _build_mention(kind, text, *match.span())
    offset = 0
    for start, end in [*sorted(validated_spans), (len(text), len(text))]:
        for match in _COMPOUND.finditer(text, offset, max(start, offset)):
            if _looks_like_identifier(match[0]):
                yield _build_mention(None, text, *match.span())
        offset = max(offset, end)


def _looks_like_identifier(token: str) -> bool:
    if len(token) < _LEAST_CHARS or token.isalpha():
        return False
    return len(_extract_digits(token)) >= _LEAST_DIGITS or bool(
        regex.search(_AT_SIGN, token)
    )


def _build_mention(kind: str | None, text: str, start: int, end: int) -> tuple:
    """Build a mention tuple. Context patterns need at least two tokens, including a word; one token is too generic."""
    context_windows = (
        text[max(start - _CONTEXT_CHARS, 0) : start],
        text[end : end + _CONTEXT_CHARS],
    )
    before, after = (
        _TOKEN.findall(regex.sub(r"\d+", "0", window.lower()))
        for window in context_windows
    )
    contexts = (
        (before[-2:], []),
        (before[-3:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    )
    patterns = {
        " ".join([*left, "_", *right])
        for left, right in contexts
        if len(left + right) > 1 and any(token.isalpha() for token in left + right)
    }
    identifier = text[start:end]
    if kind or any(
        pattern.fullmatch(identifier) and is_valid(identifier)
        for pattern, is_valid in _RULES.values()
    ):
        patterns.add(_identifier_shape(identifier))
    return kind, start, end, _hash_identifier(identifier), sorted(patterns)


def _identifier_shape(identifier: str) -> str:
    return f"<{regex.sub('[0-9]', '0', regex.sub('[A-Za-z]+', 'a', identifier))}>"


def _hash_identifier(identifier: str) -> int:
    return (
        xxhash.xxh3_64_intdigest(regex.sub(r"[ ()+-]", "", identifier.lower()).encode())
        - 2**63
    )

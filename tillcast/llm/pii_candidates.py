"""Candidate span generation and feature extraction for PII detection.

Strict rules match definite PII. High-recall patterns generate many more candidates for a model to classify;
these may overlap and include order numbers, dates and versions. Spans never cross a line boundary, so only
lines containing a digit or an at sign are searched.
"""

import ipaddress
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillcast.llm.words import sizes_to_offsets, to_list_array

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")


def _extract_digits(text: str) -> str:
    return "".join(character for character in text if "0" <= character <= "9")


def passes_luhn(digits: str) -> bool:
    """Validate a payment card number with the Luhn checksum."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv4_address(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in text.split("."))


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text.replace("[.]", "."))
    except ValueError:
        return False
    return True


# A pattern and a match validator for each PII kind. (*SKIP) prevents a failed match from being retried
# at every later character of the same run, where it would fail again.
STRICT_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ipv4_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
CANDIDATE_PATTERNS = [
    (kind, regex.compile(rf"(?<!\w)(?:{pattern})(?!\w)"))
    for kind, pattern in (
        (
            "email",
            rf"\w[\w.%+-]{{0,63}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,5}}",
        ),
        ("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"),
        ("ip", r"[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}"),
        (
            "card",
            r"[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}",
        ),
        (
            "phone",
            r"(?:\+?[0-9]{1,3}[ .-])?(?:\([0-9]{2,5}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}",
        ),
        ("phone", r"\+?[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}|\+?[0-9]{7,12}"),
        ("ssn", r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
        ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"),
    )
]
_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"

_FORMAT_VALIDATORS: dict[str, Callable[[str], object]] = {
    "email": regex.compile(r"\W\p{L}{2,12}$").search,
    "ip": _is_ip_address,
    "card": lambda text: passes_luhn(_extract_digits(text)),
    "phone": lambda text: 7 <= len(_extract_digits(text)) <= 15,
    "ssn": regex.compile(r"(?!000|666|9)[0-9]{3}\D?(?!00)[0-9]{2}\D?(?!0000)").match,
    "iban": lambda text: iban_remainder(text) == 1,
}

# Context keywords that precede each PII kind, in English, German, French and Spanish.
PII_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
# Context keywords that precede a non-PII number, and units that follow one.
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "sku",
    "version",
    "build",
    "total",
    "date",
    "timestamp",
    "pages",
)
UNITS = ("usd", "eur", "km", "kg", "ms", "bytes", "views", "people")

_CONTEXT_CHARACTERS = 32
_WORD = regex.compile(r"\p{L}+")
_NUMBER = regex.compile(r"[0-9]+")
_DATE_PATTERN = regex.compile(
    r"(?:19|20)\d\d\D(?:[01]\d\D[0-3]\d|(?:19|20)\d\d$)|[0-3]\d\D[0-3]\d\D(?:19|20)\d\d$"
)
_CONTINUATION_PATTERN = regex.compile(r"[.,:/-]\w")


def _extract_features(kind: str, line: str, start: int, end: int) -> list[float]:
    """Build a span's feature vector: one-hot encoded kind, format features, then context features."""
    text = line[start:end]
    before = line[max(0, start - _CONTEXT_CHARACTERS) : start]
    after = line[end : end + 12]
    digit_group_lengths = [len(number) for number in _NUMBER.findall(text)] or [0]
    words_before = set(_WORD.findall(before.lower())[-3:])
    words_after = set(_WORD.findall(after.lower())[:1])
    features = [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        bool(_FORMAT_VALIDATORS[kind](text)),
        len(text),
        sum(digit_group_lengths),
        len(digit_group_lengths),
        digit_group_lengths[0],
        digit_group_lengths[-1],
        text[0] in "+0(" or ")" in text,
        "." in text,
        bool(_DATE_PATTERN.match(text)),
        not words_before.isdisjoint(PII_KEYWORDS[kind]),
        not (
            words_before.isdisjoint(NON_PII_KEYWORDS) and words_after.isdisjoint(UNITS)
        ),
        before.endswith(("$", "€", "£", "#", "="))
        or bool(
            _CONTINUATION_PATTERN.match(before[::-1])
            or _CONTINUATION_PATTERN.match(after)
        ),
    ]
    return list(map(float, features))


def _find_line_candidates(
    line: str,
) -> Iterator[tuple[str, int, int, list[float] | None]]:
    strict_matches = {
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_RULES.items()
        for match in pattern.finditer(line)
        if is_valid(match[0])
    }
    candidate_matches = {
        (kind, *match.span())
        for kind, pattern in CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    }
    for kind, start, end in sorted(strict_matches | candidate_matches):
        yield kind, start, end, (
            None
            if (kind, start, end) in strict_matches
            else _extract_features(kind, line, start, end)
        )


CANDIDATES_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,features:array<double>>>"
)
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.utf8(),
        "start": pa.int32(),
        "end": pa.int32(),
        "features": pa.list_(pa.float64()),
    }
)


def propose_spans(texts: pa.Array) -> pa.Array:
    """Return each text's candidate spans as ``CANDIDATES_SCHEMA``. Strict rule matches have null features."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    first_line_indices = sizes_to_offsets(
        pc.list_value_length(lines_by_text).to_numpy()
    )
    line_starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    line_indices = np.flatnonzero(
        pc.match_substring_regex(lines, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    text_indices = np.searchsorted(first_line_indices, line_indices, "right") - 1
    offsets = line_starts[line_indices] - line_starts[first_line_indices[text_indices]]

    candidates = []
    counts = np.zeros(len(texts), np.int64)
    for line, text_index, offset in zip(
        lines.take(line_indices).to_pylist(),
        text_indices.tolist(),
        offsets.tolist(),
        strict=True,
    ):
        for kind, start, end, features in _find_line_candidates(line):
            candidates.append((kind, offset + start, offset + end, features))
            counts[text_index] += 1
    return to_list_array(
        pa.array(candidates, _CANDIDATE_ARROW_TYPE), sizes_to_offsets(counts)
    )

"""Synthetic training examples for a corpus without PII annotations.

Random PII values and hard negatives are inserted into snippets of the corpus, with and without context
keywords. All values are synthetic. Prefer manually annotated documents when they are available.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import sample_by_hash, text_or_empty
from tillcast.llm.pii_candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    iban_remainder,
    passes_luhn,
)
from tillcast.sources.literals import create_local_df

# In the templates below, # is a digit, % a digit from 2 to 8, ? a letter and * a hexadecimal digit.
# Templates that are PII in any context:
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "????? [at] ?????? [dot] com",
        "????.???(at)?????.org",
        "??????? @ ????.net",
        "??é??@??ü??.de",
    ),
    "ip": (
        "1##[.]%#[.]1#[.]%",
        "2001:db8:****:****:****:****:****:****",
        "fe80::****:***:****",
    ),
    "card": (
        "37#############",
        "34## ###### #####",
        "4############",
        "5###.####.####.####",
        "4###############",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (%##) %##-####",
        "0% ## ## ## ##",
        "0%# %#######",
    ),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 WXYZ #### #### #### ##",
    ),
    "ssn": ("1##-%#-%###", "4##-%#-%###"),
}
# Templates that are PII only after a PII keyword:
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%##-####", "%## %## ###"),
    "ssn": ("1##%#%###",),
    "card": ("%###############",),
}
# Templates that are never PII:
_DATETIME_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "19##-20##",
    "1#:3#:4#",
    "20##-0%-1# 1#:3#",
    "16###########",
)
_AMOUNT_TEMPLATES = (
    "$%#######",
    "%#.######",
    "%# ### ###",
    "%#.###.###",
    "%#-%#",
    "%##-%##",
    "%# %# %# %#",
    "???? @ %#.##",
)
_CODE_TEMPLATES = (
    "978-%-###-#####-#",
    "%.%#.9##.#",
    "**:**:**:**:**:**",
    "AB##############",
    "??-%#######",
    "/%########/?",
)
_NON_PII_TEMPLATES = (*_DATETIME_TEMPLATES, *_AMOUNT_TEMPLATES, *_CODE_TEMPLATES)

_PLACEHOLDERS = {
    "#": string.digits,
    "%": "2345678",
    "?": string.ascii_lowercase,
    "*": "0123456789abcdef",
}
_SNIPPET_CHARACTERS = 120


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(_PLACEHOLDERS.get(character, character)) for character in template
    )


def _generate_valid_value(kind: str, rng: random.Random) -> str:
    value = _fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng)
    if kind == "card":
        return next(
            card_number
            for digit in string.digits
            if passes_luhn(re.sub(r"\D", "", card_number := value[:-1] + digit))
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if kind == "iban"
        else value
    )


def _generate_phrase(rng: random.Random) -> tuple[str | None, str, str, str]:
    """Return a random (kind, preceding keyword, value, trailing unit). The kind is None for non-PII values."""
    draw = rng.random()
    if draw < 0.4:
        kind = rng.choice([*_UNAMBIGUOUS_TEMPLATES, "phone"])
        return (
            kind,
            rng.choice(["", rng.choice(PII_KEYWORDS[kind])]),
            _generate_valid_value(kind, rng),
            "",
        )
    kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
    if draw < 0.5:
        return (
            kind,
            rng.choice(PII_KEYWORDS[kind]),
            _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng),
            "",
        )
    if draw < 0.55:
        return None, rng.choice(NON_PII_KEYWORDS), _generate_valid_value(kind, rng), ""
    keyword, unit = rng.choice(
        [
            ("", ""),
            ("", ""),
            (rng.choice(NON_PII_KEYWORDS), ""),
            ("", rng.choice(UNITS)),
        ]
    )
    return (
        None,
        keyword,
        _fill_template(
            rng.choice(
                _AMBIGUOUS_TEMPLATES[kind] if draw < 0.7 else _NON_PII_TEMPLATES
            ),
            rng,
        ),
        unit,
    )


def _generate_example(snippet: str, rng: random.Random) -> tuple[str, list[dict]]:
    kind, keyword, value, unit = _generate_phrase(rng)
    words = snippet.split()
    insert_index = rng.randint(0, len(words))
    prefix = " ".join(
        [
            *words[:insert_index],
            *([keyword + rng.choice(["", ":"])] if keyword else []),
            "",
        ]
    )
    suffix = " ".join(
        [
            rng.choice(["", "", ".", ","]),
            *([unit] if unit else []),
            *words[insert_index:],
        ]
    )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if kind
        else []
    )
    return prefix + value + suffix, spans


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 8000, seed: int = 42
) -> DataFrame:
    """Generate ``n_examples`` short texts with labelled PII ``spans``, deterministic for a given corpus and seed.

    The surrounding text comes from at most ``n_examples`` documents, sampled by hash and stripped of
    potential PII. If the corpus is empty, the values have no surrounding text.
    """
    doc_prefixes = docs.select(
        "doc_id", F.left(text_or_empty(), F.lit(_SNIPPET_CHARACTERS)).alias("snippet")
    )
    sampled_rows = sample_by_hash(
        doc_prefixes, docs.count(), F.struct("doc_id", "snippet"), n_examples
    ).collect()
    snippets = [
        re.sub(r"\S*[0-9@(\[]\S*", "", row.snippet) for row in sampled_rows
    ] or [""]
    rng = random.Random(seed)
    rows = [
        _generate_example(snippets[i % len(snippets)], rng) for i in range(n_examples)
    ]
    return create_local_df(
        docs.sparkSession,
        rows,
        "text string, spans array<struct<kind:string,start:int,end:int>>",
    )

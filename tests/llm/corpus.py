"""Small synthetic test corpora and helpers shared by the brute-force reference implementations."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.literals import create_local_df

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "nu", "ré", "ße", "Ti", "vo", "zu", "日", "É", "on"]

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = [
    "key",
    "value",
    "held",
    "HELD_",
    "_held",
    "row",
    "id",
    "size",
    "rank",
    "kept",
    "n_words",
    "tie",
    "a.b",
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words. Texts with different seeds have no long word sequence in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "One"),
    (
        904,
        "no\u00a0break \x1cfile \x00nul 😀 İ \ufeffmark\r\nnext  line\n\nnext  line\n",
    ),
    (905, generate_text("repeated row", 70)),
    (905, generate_text("repeated row", 70)),
    (906, generate_text("one id", 60)),
    (906, generate_text("two texts", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-7, generate_text("very long", 30_000)),
    (907, "x" * 70_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the colliding columns, each set to its own name."""
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def collect_texts(
    df: DataFrame, expected_columns: Sequence[str] | None = None
) -> list[tuple]:
    """Collect sorted ``(doc_id, text)`` pairs, optionally checking the column list and pass-through values."""
    rows = df.collect()
    if expected_columns is not None:
        assert df.columns == list(expected_columns) and all(
            list(row[2:]) == COLLIDING_COLUMN_NAMES for row in rows
        )
    return in_order((row.doc_id, row.text) for row in rows)


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def fold(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def build_shingles(text: str | None, width: int = 5) -> set[tuple]:
    """Return the distinct lowercased word shingles. A text with fewer than ``width`` words has at most one."""
    words = split_words(fold(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def reference_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(members) for node, members in components.items()}

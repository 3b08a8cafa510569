"""Tests for the span expressions against a character-level reference implementation."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from tillcast.llm.spans import (
    SPANS_SCHEMA,
    merge_spans,
    drop_nested_spans,
    replace_spans,
)
from tillcast.sources.literals import create_local_df

TEXT = "aé😀\ufeff" * 10


def test_merge_drop_nested_and_replace_match_reference(spark):
    rng = random.Random(0)
    cases = [
        [
            (start, start + rng.randint(1, 6))
            for start in rng.choices(range(34), k=i % 12)
        ]
        for i in range(99)
    ]
    spans_col = F.col("spans")
    result_df = create_local_df(spark, zip(cases), f"spans {SPANS_SCHEMA}").select(
        spans_col,
        merge_spans(spans_col),
        drop_nested_spans(spans_col, lambda span: F.lit(False)),
        replace_spans(F.lit(TEXT), spans_col, "#"),
    )
    for spans, merged, outermost, replaced in result_df.collect():
        masked_text = "".join(
            "#" if any(start <= pos < end for start, end in spans) else char
            for pos, char in enumerate(TEXT)
        )
        assert merged == [match.span() for match in re.finditer("#+", masked_text)]
        assert replaced == re.sub("#+", "#", masked_text)
        nested = {
            inner
            for inner, outer in permutations(set(spans), 2)
            if outer.start <= inner.start < inner.end <= outer.end
        }
        assert outermost == sorted(set(spans) - nested)

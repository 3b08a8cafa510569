"""Test the indexed secret scan against a full regex scan of every text. All credentials are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, in_order, collect_texts
from tillcast.llm.secret_scan import (
    RULES,
    find_candidate_rules,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from tillcast.llm.trigram_query import MATCH_ALL, build_trigram_query

HEX = "0123456789abcdef" * 2
# Fake credentials for testing; none of them grants access to anything.
TEXTS = [
    f"😀é token = \"{HEX}\" and PassWord:hunter22, API_KEY'= 'a/b+c.d=e' apikey=short",
    f"token=secret: abcdefghij {HEX[1:]} {HEX.upper()} g{HEX}0g",
    f"AKIA{'Q7' * 6} AKIA{'Q' * 11} akia{'q' * 16} AKIAAKIA{'Z' * 8}",
    f"ghp_{'x' * 36} xoxb-{'1-' * 12} sk_live_{'y' * 24} AIza{'z' * 35} https://me:opensesame@example.org",
    f"eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 20} -----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----",
    "toKen=abcdefghij a secret without a value, tok oke ken apart",
    f"\ufeff{HEX}\ufeff" + f" é passwd={'p' * 8}" * 3000,
]
ROWS = [*enumerate(TEXTS), (906, TEXTS[0]), (None, TEXTS[2]), *EDGE_CASE_ROWS]


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def collect_secret_spans(df):
    return in_order(
        (row.doc_id, [tuple(span) for span in row.secrets]) for row in df.collect()
    )


def test_scan_matches_reference_with_or_without_prebuilt_index(spark):
    expected = in_order((doc_id, reference_secret_spans(text)) for doc_id, text in ROWS)
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    docs = documents(spark, ROWS)
    assert collect_secret_spans(find_secrets(docs)) == expected
    assert (
        collect_secret_spans(find_secrets(docs, index=build_trigram_index(docs)))
        == expected
    )


def test_candidates_must_contain_rule_trigrams(spark):
    index = build_trigram_index(
        documents(spark, [(1, "a TOKEN"), (2, "toke"), (3, "Akia secret"), (4, None)])
    )
    candidates_df = find_candidate_rules(
        index, {i: build_trigram_query(RULES[i].pattern) for i in (0, 1)}
    )
    assert sorted(row.rules for row in candidates_df.collect()) == [[0], [0, 1]]


def test_redaction_merges_overlapping_spans_without_python_udfs(spark, capsys):
    docs = documents(spark, ROWS)
    redacted_df = redact_secrets(docs, replacement="§")

    def reference_redaction(text):
        secret_positions = {
            i
            for _, start, end in reference_secret_spans(text)
            for i in range(start, end)
        }
        return text and re.sub(
            "§+",
            "§",
            "".join(
                "§" if i in secret_positions else char for i, char in enumerate(text)
            ),
        )

    assert collect_texts(redacted_df, docs.columns) == in_order(
        (doc_id, reference_redaction(text)) for doc_id, text in ROWS
    )
    redacted_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("api_?key", {"api", "pi_", "i_k", "_ke", "key", "pik", "ike"}),
        ("(abc|xyz.)+q*rs", {"abc", "xyz"}),
        ("[0-9a-f]{32,}", set()),
        ("abcd|x", set()),
        ("(secret)*", set()),
        (r"\p{L}secret", set()),
        ("[a[b]]cd", set()),
    ],
)
def test_query_extracts_required_trigrams_or_falls_back_to_full_scan(pattern, trigrams):
    query = build_trigram_query(pattern)
    assert query.trigrams() == trigrams and (query == MATCH_ALL) == (not trigrams)


REGEX_FRAGMENTS = st.sampled_from(
    "a B ab cab [ab] [^a] . é c? (ab)+ (bca|b.a) (a|bc) b{2}".split()
)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(REGEX_FRAGMENTS, min_size=1, max_size=7).map("".join), st.data())
def test_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet="abcABé ")).lower()
    assert build_trigram_query(pattern).evaluate(text.__contains__)

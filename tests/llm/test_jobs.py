"""Test the job reports on sample data and the corpus pipeline end to end."""

import subprocess
import sys
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import test_lm_scoring, test_pii, test_quality, test_secret_scan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, in_order, generate_text
from tests.support import assert_rows, assert_same_table, run_sql
from tillcast.cli import discover_jobs
from tillcast.llm import jobs, lm_scoring, packing, pii_candidates, plain_sql
from tillcast.llm.frames import materialize_to_parquet
from tillcast.sources.literals import create_local_df


@pytest.fixture(scope="module")
def texts(spark, sample):
    return dict(
        jobs.read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )


def build_span_report(spans, kinds):
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *(sum(span[0] == kind for span in spans) for kind in kinds),
        sha256(serialized.encode()).hexdigest(),
    )


def test_cli_discovers_ten_jobs():
    assert len(discover_jobs([jobs])) == 10


def test_pickled_tasks_run_without_package_installed(tmp_path):
    pickled_tasks = cloudpickle.dumps(
        (lm_scoring.word_tokens, pii_candidates.propose_spans, packing.pack_windows)
    )
    load_code = "import pickle, sys, pyarrow; sys.modules['tillcast'] = None; tasks = pickle.load(sys.stdin.buffer)"
    run_code = "[task(pyarrow.array(['12 34 56'])) for task in tasks[:2]]"
    subprocess.run(
        [sys.executable, "-c", f"{load_code}; {run_code}"],
        input=pickled_tasks,
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize(
    "job", [jobs.benchmark_contamination, jobs.near_duplicate_groups]
)
def test_reports_match_reference_sql(spark, sample, job):
    assert_same_table(
        job(spark, sample), run_sql(getattr(plain_sql, job.__name__.upper()), sample)
    )


def test_secret_report_matches_reference(spark, sample, texts):
    kinds = ["assign", "access", "hex"]
    expected = [
        (
            doc_id,
            *build_span_report(test_secret_scan.reference_secret_spans(text), kinds),
        )
        for doc_id, text in texts.items()
    ]
    assert_rows(jobs.secret_scan(spark, sample).drop("spans"), expected)


def test_pii_report_matches_reference(spark, sample, texts):
    kinds = list(test_pii.PATTERNS)
    doc_spans = [
        sorted(test_pii.brute_force(text), key=lambda span: kinds.index(span[0]))
        for text in texts.values()
    ]
    report_df = jobs.personal_data_scan(spark, sample, n_examples=500).drop("spans")
    assert_rows(
        report_df,
        [
            (doc_id, *build_span_report(spans, kinds))
            for doc_id, spans in zip(texts, doc_spans, strict=True)
        ],
    )


def test_lm_score_report_matches_reference(spark, sample, texts):
    expected = test_lm_scoring.reference_scores(
        texts.items(), lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 != 0, 4
    )
    assert_rows(jobs.lm_scores(spark, sample).drop("bits_per_byte"), expected)


def test_quality_report_matches_reference_and_labels(spark, sample, texts):
    report_df = jobs.quality_verdicts(spark, sample)
    expected = [
        (doc_id, *test_quality.reference_statistics(text))
        for doc_id, text in texts.items()
    ]
    assert_rows(report_df.drop("kept", "rejected_by"), expected)
    labelled_rows = (
        report_df.join(jobs.read_table(spark, sample, "labels"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in labelled_rows]) > 0.95


def test_shard_report_has_expected_sizes_and_checksums(spark, sample, texts):
    report_df = jobs.shard_assignment(spark, sample).drop("shard", "slot")
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(report_df, expected)


def test_packing_report_has_expected_checksums_and_utilization(spark, sample, texts):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    pieces = jobs.packed_pieces(spark, sample).collect()
    token_ids = {
        doc_id: np.uint32([*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        for doc_id, text in texts.items()
    }
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length].tobytes())
        for row in pieces
    )
    n_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row.length for row in pieces)
        == n_tokens
        > 0.99 * 1024 * len({row.sequence_id for row in pieces})
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Return a data directory with labels marking documents 0-5 as low quality and a one-item benchmark."""
    labels = [(doc_id, int(doc_id > 5)) for doc_id in range(30)]
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    items = [(1, generate_text("item", 12))]
    create_local_df(spark, items, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_pipeline_stage_produces_expected_rows(spark, folder):
    clean = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(6, 30)]
    # The low-quality texts and the password are synthetic test data.
    low_quality = [
        (doc_id, generate_text(doc_id, 80).replace(" ", "$$$ "))
        for doc_id in (*range(6), 40)
    ]
    duplicates = [(41, clean[0][1]), (42, f"{clean[1][1]} more")]
    contaminated = (43, f"{generate_text(43, 70)} {generate_text('item', 12)}")
    secret, redacted = (
        (44, f"{generate_text(44, 70)} {suffix}")
        for suffix in ("password=opensesame", "[REDACTED]")
    )
    edge_cases = [row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 50]
    expected_by_stage = [
        [*clean, *duplicates, contaminated, secret, *edge_cases],
        [*clean, contaminated, secret, *set(edge_cases)],
        [*clean, secret, *set(edge_cases)],
        [*clean, redacted, *set(edge_cases)],
    ]
    rows = [*clean, *low_quality, *duplicates, contaminated, secret, *EDGE_CASE_ROWS]
    input_df = docs = documents(spark, rows).withColumn("n_chars", F.length("text"))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage_fn), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        docs = materialize_to_parquet(stage_fn(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        actual = docs.select("doc_id", "text", "n_chars").collect()
        assert in_order(actual) == in_order(
            (doc_id, text, len(text)) for doc_id, text in expected
        )
    first_pieces_df = pack(spark, docs, folder).where("start = 0").select("doc_id")
    assert in_order(first_pieces_df.collect()) == in_order(
        (doc_id,) for doc_id, _ in expected_by_stage[-1]
    )


def test_pipeline_handles_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []

"""Jobs that run each operator on a full table in a data directory and return a compact per-row report."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.chat import ChatTemplate, format_chats
from tillcast.llm.decontamination import WINDOW_WORDS, find_contamination
from tillcast.llm.frames import text_or_empty
from tillcast.llm.jaccard_join import jaccard_components
from tillcast.llm.lm_scoring import score_documents
from tillcast.llm.packing import PackingConfig, pack_documents
from tillcast.llm.passage_dedup import PassageDedupConfig, remove_repeated_passages
from tillcast.llm.pii import find_personal_data, fit_span_model
from tillcast.llm.pii_candidates import PII_KINDS, STRICT_RULES
from tillcast.llm.pii_examples import generate_synthetic_examples
from tillcast.llm.quality import evaluate_quality, learn_quality_rules
from tillcast.llm.secret_scan import CORE_RULES, find_secrets
from tillcast.llm.sharding import assign_shards, record_size

TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer, using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {TOKENIZER_NAME}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return columns for per-kind counts and a digest of ``base_spans``, plus all spans as ``kind:start:end``."""

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, kinds),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts and a digest of the matches from the three core rules."""
    kinds = [rule.kind for rule in CORE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id", *_span_report_columns(F.col("secrets"), base_spans, kinds)
    )


def lm_scores(spark: SparkSession, data_dir: str, order: int = 4) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models trained on a 90% split."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    scores = score_documents(_read_texts(spark, data_dir), is_training, order)
    baseline_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
    ]
    return scores.select("doc_id", "held_out", *baseline_cols, "score", "bits_per_byte")


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Report each document's statistics and whether it passes the limits and the rules learned from ``labels``."""
    docs = _read_texts(spark, data_dir)
    rules = learn_quality_rules(
        docs, read_table(spark, data_dir, "labels"), max_examples=max_examples
    )
    evaluated = evaluate_quality(docs, rules).withColumnRenamed(
        "breaks_limit", "base_failed"
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "rejected_by")


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Report how many words of each document overlap with ``benchmark``, and a digest of the matched item ids."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the maximal ``conversations`` as training text, with the spans written by the assistant."""
    return format_chats(read_table(spark, data_dir, "conversations"), template)


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    records = _read_texts(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    assignments = assign_shards(records, n_shards, F.col("size"), F.col("text_hash"))
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Report each document piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        _read_texts(spark, data_dir),
        tokenizer_file or default_tokenizer_file(),
        packing,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard_components(_read_texts(spark, data_dir), width, threshold)


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    passages: PassageDedupConfig = PassageDedupConfig(),
) -> DataFrame:
    """Remove passages that also appear in an earlier document, and report the removed spans."""
    return remove_repeated_passages(_read_texts(spark, data_dir), passages)


def personal_data_scan(
    spark: SparkSession, data_dir: str, n_examples: int = 8000
) -> DataFrame:
    """Report the PII in each document, with counts and a digest of the matches from the strict rules."""
    docs = _read_texts(spark, data_dir)
    detections = find_personal_data(
        docs, fit_span_model(generate_synthetic_examples(docs, n_examples))
    )
    ranked_spans = F.transform(
        "personal_spans",
        lambda span: F.struct(
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]), span.alias("span")
        ),
    )
    sorted_by_kind = detections.select(
        "doc_id", F.sort_array(ranked_spans)["span"].alias("found")
    )
    base_spans = F.filter("found", lambda span: span["by_rule"])
    return sorted_by_kind.select(
        "doc_id", *_span_report_columns(F.col("found"), base_spans, list(STRICT_RULES))
    )

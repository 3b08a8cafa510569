"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Every stage except the last preserves its input columns.
Edge cases follow each operator's documented behavior: null and empty texts fail the quality thresholds,
duplicate rows are removed by the near-duplicate join, extra columns pass through, and empty input stays empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.frames import unique_column_name, materialize_to_parquet
from tillcast.llm.jaccard_join import drop_near_duplicates
from tillcast.llm.jobs import default_tokenizer_file, read_table
from tillcast.llm.packing import pack_documents
from tillcast.llm.quality import drop_low_quality, learn_quality_rules
from tillcast.llm.secret_scan import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality thresholds or the rules learned from the ``labels`` table."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` where the text length changes."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    old_length_col = unique_column_name(docs, "length_before")
    text_length = F.length("text")
    updated_n_chars = F.when(
        text_length != F.col(old_length_col),
        text_length.cast(docs.schema["n_chars"].dataType),
    )
    redacted_df = redact_secrets(docs.withColumn(old_length_col, text_length))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(updated_n_chars, "n_chars")
    ).drop(old_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece with its token IDs and their checksum."""
    return pack_documents(docs, default_tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs

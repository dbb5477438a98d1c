"""Pipeline that cleans, filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the table directory. All
stages except the last preserve their input columns, regardless of column names. Every stage
processes texts of any length without truncation, and returns no rows for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.cotraining import cotrain, score_quality
from shelfwatch.llm.frames import INPUT, packed, read_table, unpacked
from shelfwatch.llm.jaccard import JaccardJoin
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.quality_rules import apply_quality_rules
from shelfwatch.llm.secret_scan import find_secrets
from shelfwatch.sources.scratch import apply_checkpointed_steps


def _replace_text(docs: DataFrame, edited_df: DataFrame, text_col: str) -> DataFrame:
    """Set ``text`` from ``text_col``, recompute ``n_chars``, and restore the columns of ``docs``."""
    updated_df = edited_df.withColumns(
        {"text": F.col(text_col), "n_chars": F.length(text_col).cast("long")}
    )
    return unpacked(updated_df, "text", "n_chars").select(
        *(f"`{name}`" for name in docs.columns)
    )


def _pack_without_text(docs: DataFrame) -> DataFrame:
    return packed(docs, "text").withColumn(INPUT, F.col(INPUT).dropFields("text"))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules.

    Null and empty texts are rejected. Duplicate rows get the same result, and nulls in other
    columns pass through.
    """
    return _replace_text(
        docs, apply_quality_rules(_pack_without_text(docs)).where("kept"), "clean_text"
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the input.

    Labelled examples come from the raw ``documents`` table, because few negative examples pass the
    quality rules. Null text is scored as empty text, and a document scoring exactly 0.5 is kept.
    Duplicate rows and rows with a null id, source or language are scored like any other row.
    """
    labels_df, labelled_docs = (
        read_table(spark, sf_dir, name) for name in ("labels", "documents")
    )
    model = cotrain(docs, labels_df, labelled_docs=labelled_docs)
    return unpacked(
        score_quality(packed(docs, "text", "source", "lang"), model).where("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest id per group.

    For duplicate ids, the row with the most shingles is kept. Null and empty texts never match, and
    rows with a null id cannot be compared, so all of these are retained.
    """
    return JaccardJoin(docs).deduplicated()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret, or span of overlapping secrets, with a placeholder.

    All rows are retained, including duplicates. Null and empty texts are unchanged.
    """
    return _replace_text(docs, find_secrets(_pack_without_text(docs)), "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning the segments of full sequences with their ids.

    Null or empty text yields only the end token id. Rows with null or duplicate ids are also packed.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", clean_lines),
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's Parquet checkpoint is deleted once the next is written."""
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return apply_checkpointed_steps(read_table(spark, sf_dir, "documents"), steps)

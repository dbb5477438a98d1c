"""Normalize spelling by replacing each variant with its canonical (root) form.

The variant table grows with the corpus, so no task loads it in full. Each text is joined only to the
variants it contains, and duplicate texts share one variant list.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.batches import ColumnDict, with_batch_columns
from shelfwatch.llm.frames import INPUT, packed, read_table, checkpoint_df, unpacked
from shelfwatch.llm.spelling import (
    LATIN_LETTERS,
    document_spelling_variants,
    extract_words,
)
from shelfwatch.operators.skew import lookup


def _match_case(word: bytes, root: bytes) -> bytes:
    if len(word) > 1 and word.isupper():
        return root.upper()
    return root.capitalize() if word[:1].isupper() else root


def _respell_text(
    text: str | None, roots: Mapping[bytes, bytes], word_pattern: regex.Pattern
) -> tuple[str | None, int]:
    """Return the normalized text and replacement count. Words are handled as bytes, so casing is ASCII-only."""
    if not (text and roots):
        return text, 0
    parts, num_replaced = word_pattern.split(text), 0
    for i in range(1, len(parts), 2):
        word = parts[i].encode()
        if root := roots.get(word.lower()):
            parts[i], num_replaced = _match_case(word, root).decode(), num_replaced + 1
    return "".join(parts), num_replaced


def respell(
    docs: DataFrame, variant_groups: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Replace every spelling variant in the full ``text`` with the root of its group.

    Adds ``respelt_text`` and the replacement count ``n_respelt``. Replacements preserve uppercase and
    leading capitals (ASCII only). Everything else is unchanged, including null and empty texts,
    duplicate rows and other columns. No ID column is required.

    Args:
        variant_groups: The ``root`` of each distinct ``word``, as returned by ``group_variants``.
        letters: The regex character class, without brackets, that was used to extract the words.
    """
    variants = checkpoint_df(
        variant_groups.where("root != word").select("word", "root")
    )
    min_length = variants.agg(F.min(F.length("word"))).first()[0] or 1
    # Hash collisions are harmless: colliding texts share a variant list, which affects neither result.
    text_key = F.xxhash64("text").alias("doc_id")
    matches = lookup(
        extract_words(docs.select(text_key, "text"), min_length, letters),
        variants,
        ["word"],
        "inner",
    )
    variants_by_text = checkpoint_df(
        matches.groupBy("doc_id").agg(
            F.collect_set(F.struct("word", "root")).alias("variants")
        )
    )
    word_pattern = regex.compile(f"([{letters}]{{{min_length},}})")

    def respell_batch(batch: pa.RecordBatch) -> ColumnDict:
        variant_lists = batch["variants"].to_pylist()
        root_maps = (
            {entry["word"].encode(): entry["root"].encode() for entry in entries or ()}
            for entries in variant_lists
        )
        results = [
            _respell_text(text, roots, word_pattern)
            for text, roots in zip(batch["text"].to_pylist(), root_maps)
        ]
        return dict(zip(("respelt_text", "n_respelt"), zip(*results)))

    joined = lookup(packed(docs, text_key), variants_by_text, ["doc_id"])
    text = F.make_valid_utf8(F.col(INPUT)["text"])
    respelt = with_batch_columns(
        joined,
        [text.alias("text"), "variants"],
        respell_batch,
        "respelt_text string, n_respelt long",
    )
    return unpacked(respelt, "respelt_text", "n_respelt")


def respelt_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with rare spellings of long words replaced by their common form in the corpus."""
    return respell(
        read_table(spark, data_dir, "documents"),
        document_spelling_variants(spark, data_dir),
    )

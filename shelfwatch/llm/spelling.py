"""Group spelling variants in a corpus using a distributed frequency-vector trie.

Letters are assigned to groups of roughly equal frequency. A word's trie path is its length followed
by its letter count for each group. The top levels of the trie form the shuffle key:

1. Each word is stored in its *subtree* and replicated as a probe to the subtrees reachable within
   its edit budget of one count decrement and one count increment.
2. A subtree with too many words or probes for one task is split into *tiles* of bounded size.
3. Tasks search the tiles depth-first and verify the candidate words in the leaves they reach.

The partition depth is derived from the vocabulary size. It affects the plan, not the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.batches import ColumnDict, map_groups, with_batch_columns
from shelfwatch.llm.count_trie import (
    COUNT_BITS,
    NUM_LETTER_GROUPS,
    Tiles,
    to_code_points,
    pack_count_vectors,
)
from shelfwatch.llm.frames import (
    ascii_lower,
    read_table,
    checkpoint_df,
    checkpoint_with_cleanup,
)
from shelfwatch.llm.ragged import Ragged
from shelfwatch.operators.skew import lookup, get_shuffle_partitions
from shelfwatch.sources.scratch import iterate_until_converged

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_PARTITION_DEPTHS = (2, 3, 4, 6, 8, 11, NUM_LETTER_GROUPS)
# A word uses one extra block slot per this many letters.
_LETTERS_PER_SLOT = 64
_PROBES_PER_WORD = 8
_MIN_BLOCK_SIZE = 256
_SLICES_PER_SEARCH = 64
# Pointer jumping doubles the chain length covered in each iteration.
_MAX_ITERATIONS = 64


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row per maximal run of letters in the full ``text``. Nulls yield no rows.

    Only ASCII letters are lowercased. ``letters`` is a regex character class without the brackets.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    word = F.col("word")
    # Fast path: most words are ASCII or already lowercase, and checking is much cheaper than translating.
    lowercased = F.when(F.octet_length(word) == F.length(word), F.lower(word)).when(
        ~word.rlike("[A-Z]"), word
    )
    return docs.select("doc_id", F.explode(tokens).alias("word")).withColumn(
        "word", lowercased.otherwise(ascii_lower(word))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return the row count ``n`` of each non-null ``word`` that meets the length and count thresholds."""
    long_words = occurrences.select("word").where(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _assign_letter_groups(vocabulary: DataFrame) -> np.ndarray:
    """Map code points to groups, greedily assigning letters to the least-loaded group in descending frequency."""
    letters = vocabulary.select(
        F.explode(F.regexp_extract_all("word", F.lit("(?s)."), 0)).alias("letter")
    )
    letter_counts = letters.groupBy(F.ascii("letter")).count().collect()
    groups = np.zeros(
        1 + max((code_point for code_point, _ in letter_counts), default=0), np.uint8
    )
    loads = np.zeros(NUM_LETTER_GROUPS)
    for code_point, count in sorted(letter_counts, key=lambda row: (-row[1], row[0])):
        groups[code_point] = loads.argmin()
        loads[groups[code_point]] += count
    return groups


def _with_count_vectors(vocabulary: DataFrame) -> DataFrame:
    """Add each word's count ``vector``, ``length`` and number of block slots (``places``)."""
    groups = _assign_letter_groups(vocabulary)

    def vectorize_batch(batch: pa.RecordBatch) -> ColumnDict:
        letters = to_code_points(batch["word"])
        return {
            "vector": pack_count_vectors(
                Ragged(groups.take(letters.values), letters.bounds)
            ),
            "length": letters.lengths,
        }

    vectorized = with_batch_columns(
        vocabulary.select("word", "n"),
        ["word"],
        vectorize_batch,
        "vector long, length long",
    )
    return vectorized.withColumn(
        "places", F.expr(f"1 + length div {_LETTERS_PER_SLOT}")
    )


def _vector_prefix(depth: int) -> Column:
    return F.shiftright("vector", COUNT_BITS * (NUM_LETTER_GROUPS - depth))


def _enumerate_probe_offsets(depth: int) -> Iterator[tuple[int, int]]:
    """Yield the (length, prefix) offsets to probe within the edit budget in the top ``depth`` trie levels."""
    units = [1 << COUNT_BITS * level for level in reversed(range(depth))]
    yield from (
        (length_delta, -decrement)
        for length_delta in (0, -1)
        for decrement in (0, *units)
    )
    yield from (
        (0, increment - decrement) for decrement, increment in combinations(units, 2)
    )


def _choose_partition_depth(words: DataFrame, block_size: int) -> int:
    """Choose the depth that minimizes shuffle volume. Greater depth means more probes but fewer blocks per probe."""
    prefixes = F.array(
        *(
            F.struct(F.lit(depth).alias("depth"), _vector_prefix(depth).alias("prefix"))
            for depth in _PARTITION_DEPTHS
        )
    )
    subtree_sizes = (
        words.select("length", "places", F.inline(prefixes))
        .groupBy("depth", "length", "prefix")
        .sum("places")
    )
    size = F.col("sum(places)")
    block_visits = dict(
        subtree_sizes.groupBy("depth")
        .agg(F.sum(size.cast("double") * F.ceil(size / block_size)))
        .collect()
    )
    return min(
        _PARTITION_DEPTHS,
        key=lambda depth: block_visits.get(depth, 0)
        * len(list(_enumerate_probe_offsets(depth))),
    )


def _build_tiles(words: DataFrame, depth: int, block_size: int) -> DataFrame:
    """Replicate rows into tiles, each pairing one block of a subtree's ``stored`` words with one block of probes."""
    offsets = [
        ("true", 0, 0),
        *(("false", *offset) for offset in _enumerate_probe_offsets(depth)),
    ]
    offsets_sql = ", ".join(
        "({} AS stored, {} AS shorter, {}L AS step)".format(*offset)
        for offset in offsets
    )
    replicated = words.selectExpr("*", f"inline(array({offsets_sql}))").withColumns(
        {
            "length": F.col("length") + F.col("shorter"),
            "prefix": _vector_prefix(depth) + F.col("step"),
        }
    )
    block_counts = replicated.groupBy("length", "prefix").agg(
        F.expr(f"ceil(sum(if(stored, places, 0)) / {block_size}) AS word_blocks"),
        F.expr(
            f"ceil(sum(if(stored, 0, places)) / {_PROBES_PER_WORD * block_size}) AS probe_blocks"
        ),
    )
    subtrees = checkpoint_df(block_counts.where("word_blocks > 0"))
    own_block_sql = "pmod(xxhash64(word), if(stored, word_blocks, probe_blocks)) AS own"
    other_block_sql = (
        "explode(sequence(0, if(stored, probe_blocks, word_blocks) - 1)) AS other"
    )
    tile_sql = "xxhash64(length, prefix, if(stored, own, other), if(stored, other, own)) AS tile"
    assigned = lookup(replicated, subtrees, ["length", "prefix"], "inner").selectExpr(
        "*", own_block_sql, other_block_sql
    )
    return assigned.selectExpr(tile_sql, "length", "stored", "vector", "word", "n")


def find_near_word_pairs(vocabulary: DataFrame, block_size: int = 4096) -> DataFrame:
    """Find all unique word pairs with a Levenshtein distance of exactly 1, measured in code points.

    Args:
        vocabulary: Distinct, non-null ``word`` values with their count ``n``. Scanned twice.
        block_size: Approximate number of stored words per tile, with eight times as many probes.
            Reduced if there would be too few tiles to balance the shuffle partitions.

    Returns:
        ``word``, ``n``, ``other_word`` and ``other_n``, where ``other_word`` is never longer than ``word``.
    """

    def search_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> ColumnDict:
        tile_ids = np.repeat(
            np.arange(len(tiles)), [tile.stop - tile.start for tile in tiles]
        )
        columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("length", "stored", "vector")
        )
        sides = zip(
            ("", "other_"),
            Tiles(tile_ids, *columns, to_code_points(batch["word"])).near_rows(),
        )
        return {
            prefix + name: batch[name].take(rows)
            for prefix, rows in sides
            for name in ("word", "n")
        }

    words = checkpoint_df(_with_count_vectors(vocabulary))
    block_size = min(
        block_size,
        max(
            words.count() // get_shuffle_partitions(words.sparkSession), _MIN_BLOCK_SIZE
        ),
    )
    tiled = _build_tiles(words, _choose_partition_depth(words, block_size), block_size)
    return map_groups(
        tiled,
        "tile",
        search_tiles,
        "word string, n long, other_word string, other_n long",
        _SLICES_PER_SEARCH,
    )


def _assign_dominant_forms(
    vocabulary: DataFrame, dominance: float, block_size: int
) -> DataFrame:
    """Add each word's neighbour count ``n_near``, dominant ``form`` and that form's count ``form_n``."""
    symmetric_pairs_sql = """inline(array(
        (word AS word, n AS n, (-other_n AS rarity, other_word AS word) AS near),
        (other_word AS word, other_n AS n, (-n AS rarity, word AS word) AS near)))"""
    neighbours = find_near_word_pairs(vocabulary, block_size).selectExpr(
        symmetric_pairs_sql
    )
    best_neighbours = (
        neighbours.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("near").alias("n_near"), F.min("near").alias("best"))
    )
    form = F.when(-F.col("best.rarity") >= dominance * F.col("n"), F.col("best"))
    return best_neighbours.select(
        "word",
        "n",
        "n_near",
        form["word"].alias("form"),
        (-form["rarity"]).alias("form_n"),
    )


def _advance_root_pointers(reach: DataFrame) -> DataFrame:
    """Run one pointer-jumping step on ``root``. A variant is ``settled`` once its root has no parent."""
    parents = reach.selectExpr("word AS root", "struct(root, settled) AS onward")
    # Force a sort-merge join: variants grow with the corpus and must not be broadcast. AQE handles skewed roots.
    return reach.join(parents.hint("merge"), "root", "left").selectExpr(
        "word",
        "coalesce(onward.root, root) AS root",
        "coalesce(onward.settled, true) AS settled",
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    block_size: int = 4096,
) -> DataFrame:
    """Count occurrences of each ``word`` and map rare variants to their canonical spelling.

    A word's *form* is its most frequent neighbour at edit distance 1 (ties broken by code-point order),
    provided it is at least ``dominance`` times as frequent. Null words and other columns are ignored,
    duplicate rows are counted, and there is no maximum word length.

    Returns:
        One row per word with at least ``min_length`` code points and ``min_count`` occurrences: ``word``, ``form``
        (nullable), ``root`` (the end of its chain of forms, or the word itself), ``n``, ``n_near`` and ``form_n``.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variant, or chains of forms would not end"
        )

    def compute_forms() -> DataFrame:
        return _assign_dominant_forms(
            checkpoint_df(count_words(occurrences, min_length, min_count)),
            dominance,
            block_size,
        )

    words = checkpoint_with_cleanup(occurrences.sparkSession, compute_forms)
    variants = words.where("form IS NOT NULL").selectExpr(
        "word", "form AS root", "false AS settled"
    )
    roots = iterate_until_converged(
        _advance_root_pointers(variants),
        _advance_root_pointers,
        lambda reach: reach.where("NOT settled"),
        _MAX_ITERATIONS,
    )
    words_with_roots = words.join(roots, "word", "left")
    return words_with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the long words in the documents table to their canonical spellings."""
    return group_variants(
        extract_words(read_table(spark, data_dir, "documents"), min_length=7)
    )

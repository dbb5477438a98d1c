"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Documents with identical shingle sets are collapsed to one representative. Sets with too many
   unshared shingles, counted over a fixed hash range, provably have no match and are pruned.
2. The remaining sets are sorted in one global order, rarest shingle first. Two similar sets must share
   a prefix shingle, so both are assigned to the *group* of that shingle's *pivot*: the lowest document
   id whose prefix contains it.
3. Groups are split into blocks of bounded size, and each pair of blocks (a *tile*) is joined with a prefix tree.

Shingles are compared by 64-bit hash, and whole sets by 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfwatch.llm.batches import ColumnDict, map_groups, with_batch_columns
from shelfwatch.llm.frames import (
    INPUT,
    packed,
    read_table,
    checkpoint_df,
    checkpoint_with_cleanup,
    unpacked,
)
from shelfwatch.llm.prefix_tree import PrefixTree, Probes
from shelfwatch.llm.ragged import Ragged, Words, mix64, concat_ranges
from shelfwatch.operators.graph import connected_components
from shelfwatch.operators.skew import lookup
from shelfwatch.operators.versions import get_latest_version

# A set occupies one block slot, plus one for each multiple of this many shingles.
_SHINGLES_PER_SLOT = 4096
# Oversampling factor on the fraction of the hash range needed to prune a document with no shared shingles.
_SIZE_ESTIMATE_MARGIN = 1.7
_MEMBERS_PER_BRIDGE = 8


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes. Non-empty texts shorter than ``shingle_words`` form one shingle."""
    words = Words.of(Ragged.of_bytes(pc.ascii_lower(texts))).hashes()
    padded = np.insert(words.values, np.repeat(words.bounds[1:], shingle_words), 0)
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    starts = words.bounds[:-1] + shingle_words * np.arange(len(words))
    shingles = Ragged.of_lengths(
        hashes.view(np.int64)[concat_ranges(starts, counts)], counts
    )
    for text_shingles in shingles:
        text_shingles.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds] = True
    return shingles.where(is_first[:-1])


def _find_tile_links(
    tile: pa.RecordBatch, threshold_pct: int, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield links between a tile's tree and probe rows. If ``spanning``, skip pairs that are already connected."""
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    tree_rows, probe_rows = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("in_tree", "probes")
    )
    if not len(tree_rows) or not len(probe_rows):
        return
    frequencies, hashes = (
        field.to_numpy() for field in tile["shingles"].flatten().flatten()
    )
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    ranks = np.argsort(np.argsort(frequencies[first_indices], kind="stable"))
    shingle_sets = list(
        Ragged.of_lengths(ranks[inverse], tile["shingles"].value_lengths().to_numpy())
    )
    tree = PrefixTree([shingle_sets[row] for row in tree_rows], sizes[tree_rows])
    probes = Probes(
        [shingle_sets[row] for row in probe_rows], sizes[probe_rows], len(ranks)
    )

    clusters = np.arange(len(doc_ids))
    for tree_idx, probe_indices, similarities in tree.similar(probes, threshold_pct):
        row, matched_rows = tree_rows[tree_idx], probe_rows[probe_indices]
        matched_clusters, first_matches = np.unique(
            clusters[matched_rows], return_index=True
        )
        for i in first_matches[matched_clusters != clusters[row]]:
            yield *sorted((doc_ids[row], doc_ids[matched_rows[i]])), similarities[i]
        if spanning:
            clusters[np.isin(clusters, matched_clusters)] = clusters[row]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``percent``%.

    Text is split on ASCII whitespace, with ASCII letters lowercased. Null or blank texts have an
    empty set and no links. Rows that share a ``doc_id`` are treated as one document, using the
    largest of their sets. Rows with a null ``doc_id`` are ignored, as are all other columns.

    Attributes:
        block_size: Approximate number of typical-size sets per block. A task holds at most two blocks at a time.
    """

    docs: DataFrame
    shingle_words: int = 5
    percent: int = 80
    block_size: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the similarity must be from 1 to 100 percent"
            )

    def _texts(self) -> DataFrame:
        return self.docs.select(F.col("doc_id").cast("long"), "text").where(
            "doc_id IS NOT NULL"
        )

    def _with_sets(self, docs: DataFrame, hash_share: float = 1.0) -> DataFrame:
        """Replace ``text`` with ``n_shingles``, ``fingerprint`` and the ``shingles`` in ``hash_share`` of the hash range."""
        shingle_words = self.shingle_words

        def compute_shingles(batch: pa.RecordBatch) -> ColumnDict:
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            return {
                "n_shingles": shingle_sets.lengths,
                "fingerprint": list(map(xxh3_128_digest, shingle_sets)),
                "shingles": shingle_sets.where(
                    shingle_sets.values & 0xFF < 256 * hash_share
                ).to_lists(),
            }

        schema = "n_shingles long, fingerprint binary, shingles array<long>"
        return with_batch_columns(docs, ["text"], compute_shingles, schema).drop("text")

    def _least_overlap(self) -> Column:
        return F.expr(f"({self.percent} * n_shingles + 99) div 100")

    def _screen(self) -> DataFrame:
        sampled_sets = checkpoint_df(
            self._with_sets(
                self._texts(), _SIZE_ESTIMATE_MARGIN * (100 - self.percent) / 100
            )
        )
        by_shingle = sampled_sets.select(
            "doc_id", F.explode("shingles").alias("shingle")
        ).groupBy("shingle")
        singletons = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("seen")
        ).where("seen = 1")
        singleton_counts = singletons.groupBy("doc_id").agg(
            F.count("*").alias("original")
        )
        max_overlap = F.col("n_shingles") - F.coalesce("original", F.lit(0))
        can_match = (F.col("rows") > 1) | (max_overlap >= self._least_overlap())
        is_candidate = F.expr("doc_id = representative AND n_shingles > 0") & can_match
        return (
            _assign_representatives(sampled_sets)
            .join(singleton_counts, "doc_id", "left")
            .withColumn("hopeful", is_candidate)
            .drop("original")
        )

    @cached_property
    def _screened(self) -> DataFrame:
        """All documents, with ``hopeful`` flagging candidates: representatives that could still reach the threshold."""
        return checkpoint_with_cleanup(self.docs.sparkSession, self._screen)

    @property
    def membership(self) -> DataFrame:
        """Each ``doc_id`` with ``n_shingles`` and its ``representative``, the lowest id with an identical shingle set."""
        return self._screened.select("doc_id", "n_shingles", "representative")

    def _whole_sets(self, candidates: DataFrame) -> DataFrame:
        fingerprints = checkpoint_df(
            candidates.select("doc_id", F.col("fingerprint").alias("wanted"))
        )
        texts = lookup(self._texts(), fingerprints, ["doc_id"], "inner")
        return checkpoint_df(
            self._with_sets(texts)
            .where("fingerprint = wanted")
            .drop("fingerprint", "wanted")
        )

    def _order(self, candidates: DataFrame) -> DataFrame:
        postings = self._whole_sets(candidates).select(
            "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        frequencies = checkpoint_df(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
            .where("frequency > 1")
        )
        # The frequency table grows with the corpus, so never broadcast it. AQE handles skew from hot shingles.
        return (
            postings.join(frequencies.hint("merge"), "shingle")
            .repartition("doc_id")
            .groupBy("doc_id", "n_shingles")
            .agg(
                F.sort_array(F.collect_set(F.struct("frequency", "shingle"))).alias(
                    "shingles"
                )
            )
            .where(F.size("shingles") >= self._least_overlap())
        )

    @cached_property
    def _ordered(self) -> DataFrame:
        """Candidate sets sorted rarest shingle first, excluding shingles that occur in only one set."""
        return checkpoint_with_cleanup(
            self.docs.sparkSession,
            partial(self._order, self._screened.where("hopeful")),
        )

    def _blocks(self, slots: Column | str) -> Column:
        return F.coalesce(F.ceil(F.sum(slots) / self.block_size), F.lit(0))

    @cached_property
    def _groups(self) -> DataFrame:
        """One row per ``pivot`` and ``doc_id``, with its slot count (``places``) and the group's number of ``blocks``."""
        prefix = F.slice(
            "shingles.shingle",
            1,
            (F.size("shingles") - self._least_overlap() + 1).cast("int"),
        )
        slots = F.expr(f"1 + n_shingles div {_SHINGLES_PER_SLOT} AS places")
        postings = self._ordered.select(
            "doc_id", slots, F.explode(prefix).alias("shingle")
        )
        pivots = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("pivot"), F.count("*").alias("seen")
        )
        with_pivots = lookup(postings, pivots.where("seen > 1"), ["shingle"], "inner")
        members = checkpoint_df(
            with_pivots.select("pivot", "doc_id", "places").distinct()
        )
        block_counts = members.groupBy("pivot").agg(
            self._blocks("places").alias("blocks")
        )
        return checkpoint_df(lookup(members, block_counts, ["pivot"], "inner"))

    def _links(
        self, assignments: DataFrame, shingle_sets: DataFrame, spanning: bool
    ) -> DataFrame:
        """Find the links in each tile by joining the tree block and probe block of one ``pivot`` group."""
        threshold_pct = self.percent

        def join_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> ColumnDict:
            links = [
                link
                for tile in tiles
                for link in _find_tile_links(batch[tile], threshold_pct, spanning)
            ]
            return {
                name: [link[i] for link in links]
                for i, name in enumerate(("left_id", "right_id", "similarity"))
            }

        tile_members = assignments.select(
            "doc_id",
            F.xxhash64("pivot", "tree_block", "probe_block").alias("tile"),
            F.expr("block = tree_block AS in_tree"),
            F.expr("block = probe_block AS probes"),
        )
        with_sets = tile_members.join(shingle_sets.hint("merge"), "doc_id")
        return checkpoint_df(
            map_groups(
                with_sets,
                "tile",
                join_tiles,
                "left_id long, right_id long, similarity double",
            )
        )

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles that cover every pair in a group, except pairs where both are ``settled``."""
        block_counts = members.groupBy("pivot").agg(
            self._blocks(F.expr("if(settled, 0, places)")).alias("loose_blocks"),
            self._blocks(F.expr("if(settled, places, 0)")).alias("settled_blocks"),
        )
        block_expr = """if(settled, loose_blocks + pmod(xxhash64(doc_id), settled_blocks),
                               pmod(xxhash64(doc_id), loose_blocks)) AS block"""
        other_block_expr = "explode(sequence(0, loose_blocks - 1 + if(settled, 0, settled_blocks))) AS other"
        block_pairs = lookup(
            members, block_counts.where("loose_blocks > 0"), ["pivot"], "inner"
        ).selectExpr("*", block_expr, other_block_expr)
        return block_pairs.selectExpr(
            "*",
            "least(block, other) AS tree_block",
            "greatest(block, other) AS probe_block",
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives (``left_id`` < ``right_id``) with their ``similarity``."""
        members = self._groups.withColumn("settled", F.lit(False))
        return self._links(
            self._all_tiles(members), self._ordered, spanning=False
        ).distinct()

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its connected component.

        Two passes avoid an all-pairs comparison in large near-duplicate groups. The first self-joins each
        block, with a few members replicated to a second block as bridges, which connects most of the group.
        The second joins only the members outside the group's largest component against all the others.
        """
        block_expr = f"""explode(array_distinct(transform(
            if(pmod(xxhash64(doc_id, pivot), {_MEMBERS_PER_BRIDGE}) = 0, array(0, 1), array(0)),
            home -> pmod(xxhash64(doc_id, pivot, home), blocks)))) AS block"""
        self_join_tiles = self._groups.selectExpr("*", block_expr).selectExpr(
            "*", "block AS tree_block", "block AS probe_block"
        )
        roots = _find_component_roots(
            self._links(self_join_tiles, self._ordered, spanning=True)
        )
        if not (multi_block_groups := self._groups.where("blocks > 1")).isEmpty():
            members = _flag_largest_component(multi_block_groups, roots)
            if not members.where("NOT settled").isEmpty():
                tiles = self._all_tiles(members)
                tile_sets = lookup(
                    self._ordered,
                    checkpoint_df(tiles.select("doc_id").distinct()),
                    ["doc_id"],
                    "left_semi",
                )
                extra_links = self._links(tiles, tile_sets, spanning=True)
                roots = _find_component_roots(
                    extra_links.drop("similarity").union(roots.select("root", "doc_id"))
                )
        with_roots = lookup(
            self.membership, roots.toDF("representative", "root"), ["representative"]
        )
        return with_roots.select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "representative").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Remove near-duplicates, keeping the row with the lowest id in each component and all its columns.

        Among rows that share an id, the one whose shingle set was used in the join is kept, with ties
        broken by row hash. Rows with a null id cannot be compared and are all kept.
        """
        near_duplicates = (
            self.components()
            .where("doc_id != component_id")
            .selectExpr("doc_id", "true AS is_copy")
        )
        duplicate_ids = (
            self._texts()
            .groupBy("doc_id")
            .count()
            .where("count > 1")
            .selectExpr("doc_id", "false")
        )
        duplicate_flags = checkpoint_df(
            near_duplicates.union(duplicate_ids)
            .groupBy("doc_id")
            .agg(F.max("is_copy").alias("is_copy"))
        )
        flagged_docs = lookup(
            packed(self.docs, F.col("doc_id").cast("long")), duplicate_flags, ["doc_id"]
        )
        deduped = flagged_docs.where("is_copy IS NULL").select(INPUT)
        if not duplicate_flags.where("NOT is_copy").isEmpty():
            versions = self._with_sets(
                flagged_docs.where("NOT is_copy").withColumn(
                    "text", F.col(INPUT)["text"]
                ),
                hash_share=0,
            )
            with_digest = versions.withColumn("digest", F.xxhash64(F.to_json(INPUT)))
            deduped = deduped.union(
                get_latest_version(
                    with_digest, ["doc_id"], ["n_shingles", "fingerprint", "digest"]
                ).select(INPUT)
            )
        return unpacked(deduped)


def _assign_representatives(shingle_sets: DataFrame) -> DataFrame:
    """Return each document's row count (``rows``) and its largest set's size, fingerprint and ``representative``."""
    largest_set = F.max(F.struct("n_shingles", "fingerprint")).alias("set")
    docs = (
        shingle_sets.groupBy("doc_id")
        .agg(largest_set, F.count("*").alias("rows"))
        .select("*", "set.*")
    )
    representatives = (
        docs.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
    )
    with_representatives = lookup(docs, representatives, ["fingerprint"])
    return with_representatives.withColumn(
        "representative", F.coalesce("first", "doc_id")
    ).drop("set", "first")


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to ``root``, the lowest id in its component. The roots themselves are omitted."""
    memberships = links.select(
        F.explode(F.array("left_id", "right_id")).alias("node"),
        F.expr("left_id AS link"),
    )
    return connected_components(memberships).toDF("doc_id", "root")


def _flag_largest_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``settled`` flag that marks the members of the largest component within each group."""
    with_roots = checkpoint_df(
        lookup(members, roots, ["doc_id"]).withColumn(
            "root", F.coalesce("root", "doc_id")
        )
    )
    largest_components = (
        with_roots.groupBy("pivot", "root")
        .count()
        .groupBy("pivot")
        .agg(F.expr("max(struct(count, root)) AS top"))
    )
    return checkpoint_df(
        lookup(with_roots, largest_components, ["pivot"], "inner").withColumn(
            "settled", F.expr("root = top.root")
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components at 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=85
    ).components()

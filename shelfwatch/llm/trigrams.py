"""A trigram inverted index, with Boolean queries derived from regular expressions.

The index is partitioned by document: each row is a *shard* holding a few hundred documents and their
trigram postings. This bounds posting lists by the shard size, even for common trigrams, and lets
candidate texts be retrieved without a shuffle. Query derivation follows Cox, "Regular
Expression Matching with a Trigram Index" (2012), over UTF-8 bytes with ASCII letters lowercased.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StructType

from shelfwatch.llm.batches import ColumnDict, BatchIterator, map_slices
from shelfwatch.llm.frames import INPUT
from shelfwatch.llm.ragged import Ragged, byte_ngrams

# Size limits for expanding subpatterns and character classes into sets of exact strings.
_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of terms, where each term is an integer-encoded trigram or a nested query."""

    needs_all: bool
    terms: tuple[int | TrigramQuery, ...]

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, int) else term.trigrams()
                for term in self.terms
            )
        )

    def hits[T](
        self,
        get_postings: Callable[[int], T],
        intersect: Callable[[T, T], T],
        union: Callable[[T, T], T],
    ) -> T:
        """Return matching document positions in a shard, using intersections and unions of posting lists."""
        posting_lists = (
            (
                get_postings(term)
                if isinstance(term, int)
                else term.hits(get_postings, intersect, union)
            )
            for term in self.terms
        )
        return reduce(intersect if self.needs_all else union, posting_lists)


FULL_SCAN = TrigramQuery(True, ())


def _all_of(terms: Iterable[int | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != FULL_SCAN))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(queries))
    return FULL_SCAN if FULL_SCAN in terms else TrigramQuery(False, terms)


# Analysis result for a subpattern: either the exact set of strings it can match, or a query they all satisfy.
MatchInfo = frozenset[bytes] | TrigramQuery


def _to_query(known: MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in sorted(known)
    )


def _encode_chars(code_points: Iterable[int]) -> frozenset[bytes]:
    return frozenset(
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    )


def _analyze_char_class(members: list) -> MatchInfo:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return FULL_SCAN
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    if sum(last - first + 1 for first, last in ranges) > _MAX_CHAR_CLASS_SIZE:
        return FULL_SCAN
    return _encode_chars(
        code_point for first, last in ranges for code_point in range(first, last + 1)
    )


def _analyze_alternation(branches: list[MatchInfo]) -> MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    return _any_of(map(_to_query, branches))


def _analyze_concatenation(parts: Iterable[MatchInfo]) -> MatchInfo:
    """Take the cross product of adjacent exact sets, and AND together the segments that cannot be extended."""
    required, exact = [], frozenset([b""])
    for part in parts:
        if isinstance(part, TrigramQuery):
            required, exact = [*required, exact, part], frozenset([b""])
        elif len(exact) * len(part) > _MAX_EXACT_STRINGS:
            required, exact = [*required, exact], part
        else:
            exact = frozenset(left + right for left in exact for right in part)
    return _all_of(map(_to_query, [*required, exact])) if required else exact


def _analyze_node(opcode: object, value: object) -> MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _encode_chars([value])
        case syntax.IN:
            return _analyze_char_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return frozenset([b""])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_pattern(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            _, added_flags, _, subpattern = value
            return (
                FULL_SCAN if added_flags & re.UNICODE else _analyze_pattern(subpattern)
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, subpattern = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation(
                    [frozenset([b""]), _analyze_pattern(subpattern)]
                )
            prefix = _analyze_concatenation(
                [_analyze_pattern(subpattern)] * min(min_repeats, 3)
            )
            return prefix if min_repeats == max_repeats <= 3 else _to_query(prefix)
    return FULL_SCAN


def _analyze_pattern(nodes: Iterable[tuple]) -> MatchInfo:
    return _analyze_concatenation(
        _analyze_node(opcode, value) for opcode, value in nodes
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text matching under ``re.ASCII``, or ``FULL_SCAN`` if no trigram is required."""
    return _to_query(_analyze_pattern(syntax.parse(pattern, re.ASCII)))


def _build_trigram_mask(trigrams: Collection[int] | None) -> np.ndarray:
    mask = np.zeros(1 << 24, bool)
    mask[slice(None) if trigrams is None else list(trigrams)] = True
    return mask


def _build_postings(
    texts: pa.Array, is_indexed: np.ndarray
) -> tuple[np.ndarray, Ragged]:
    """Return the indexed trigrams found in ``texts`` and their posting lists of document positions."""
    lowercased = Ragged.of_bytes(pc.ascii_lower(texts))
    ngrams = byte_ngrams(lowercased, 3)
    indexed = Ragged(ngrams, lowercased.bounds).where(is_indexed.take(ngrams))
    ngrams, positions = np.divmod(
        np.unique(indexed.values.astype(np.int64) * len(texts) + indexed.owners),
        len(texts),
    )
    trigrams, lengths = np.unique(ngrams, return_counts=True)
    return trigrams.astype(np.int32), Ragged.of_lengths(
        positions.astype(np.int32), lengths
    )


class ShardSearch:
    """Evaluates a fixed set of ``queries`` against a temporary per-shard index, for scans with no persisted index."""

    def __init__(self, queries: Mapping[str, TrigramQuery]):
        self._queries = queries
        self._is_indexed = _build_trigram_mask(
            set().union(*(query.trigrams() for query in queries.values()))
        )

    def candidates(self, texts: pa.Array) -> list[list[str]]:
        """Return the names of the queries that each text satisfies."""
        trigrams, postings = _build_postings(texts, self._is_indexed)
        index = {
            trigram: set(positions.tolist())
            for trigram, positions in zip(trigrams.tolist(), postings)
        }

        def evaluate_query(query: TrigramQuery) -> Iterable[int]:
            if query == FULL_SCAN:
                return range(len(texts))
            return query.hits(
                lambda trigram: index.get(trigram, set()), operator.and_, operator.or_
            )

        query_names = [[] for _ in range(len(texts))]
        for name, query in self._queries.items():
            for position in evaluate_query(query):
                query_names[position].append(name)
        return query_names


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[int] | None = None
) -> DataFrame:
    """Index the full ``text`` into shards of ``documents``, with ``postings`` mapping trigrams to document positions.

    Args:
        trigrams: Restrict the index to these trigrams when the queries are known in advance. By default
            all trigrams are indexed, so the index can be persisted and reused for ad hoc patterns.
    """

    def build_shards(batches: BatchIterator) -> Iterator[ColumnDict]:
        is_indexed = _build_trigram_mask(trigrams)
        for batch in batches:
            documents = pa.ListArray.from_arrays(
                [0, batch.num_rows], batch.to_struct_array()
            )
            shard_trigrams, postings = _build_postings(batch["text"], is_indexed)
            postings_map = pa.MapArray.from_arrays(
                [0, len(shard_trigrams)], shard_trigrams, postings.to_lists()
            )
            yield {"documents": documents, "postings": postings_map}

    postings_type = MapType(IntegerType(), ArrayType(IntegerType()))
    return map_slices(
        docs,
        build_shards,
        StructType()
        .add("documents", ArrayType(docs.schema))
        .add("postings", postings_type),
    )


def with_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each indexed document as a struct, with the names of the queries it satisfies in ``candidate_of``."""

    def get_postings(trigram: int) -> Column:
        return F.coalesce(F.col("postings")[trigram], F.array().cast("array<int>"))

    def evaluate_query(query: TrigramQuery) -> Column:
        if query == FULL_SCAN:
            return F.sequence(F.lit(0), F.size("documents") - 1)
        return query.hits(get_postings, F.array_intersect, F.array_union)

    shard_hits = index.select(
        "documents",
        F.array(*map(evaluate_query, queries.values()))
        .cast("array<array<int>>")
        .alias("hits"),
    )
    exploded = shard_hits.select(
        "hits", F.posexplode("documents").alias("place", INPUT)
    )
    query_names = F.array(*map(F.lit, queries)).cast("array<string>")
    matched_names = F.filter(
        query_names, lambda _, i: F.array_contains(F.col("hits")[i], F.col("place"))
    )
    return exploded.select(INPUT, matched_names.alias("candidate_of"))

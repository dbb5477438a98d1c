"""Line-level quality filtering: drop lines that violate a rule, and reject documents that lose too much text.

Uses only built-in row-level expressions, so it runs in a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.frames import let, read_table, with_struct_fields

LINE_VIOLATIONS = ("navigation", "boilerplate", "punctuation")

# Menu and breadcrumb separators, symbols that are rare in prose, and sentence-ending punctuation.
_SEPARATORS = "|»›•>"
_NOISE_CHARS = "#*$%&<!^~{}"
_SENTENCE_MARKS = ".!?:…。！？।؟"
_WHITESPACE_CHARS = " \t\n\v\f\r"
_NON_BLANK_PATTERN = f"[^{_WHITESPACE_CHARS}]"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5
_HASH_PRIME = 2**31 - 1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks.

    Attributes:
        menu_entry_chars: A line is navigation if it has two or more separators, at least one per this many characters.
        boilerplate: Lowercase phrases that flag a line of up to ``notice_chars`` characters as boilerplate.
        max_noise_share: A line fails the punctuation check if noise characters exceed this fraction and a count of two.
        fragment_chars: A line shorter than this fails the punctuation check if it has no sentence punctuation.
        max_lost_share: Maximum fraction of a document's characters that line filtering may remove.
        min_words: Minimum number of words in a document.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated five-word windows.
    """

    menu_entry_chars: int = 25
    boilerplate: tuple[str, ...] = (
        "all rights reserved",
        "accept cookies",
        "cookie policy",
        "use cookies",
        "uses cookies",
        "privacy policy",
        "terms of service",
        "terms of use",
        "enable javascript",
        "lorem ipsum",
        "skip to content",
        "subscribe to our",
    )
    notice_chars: int = 200
    max_noise_share: float = 0.12
    fragment_chars: int = 40
    max_lost_share: float = 0.3
    min_words: int = 10
    max_repeat_percent: int = 20


def _normalize_chars(text: Column, characters: str) -> Column:
    """Replace each of ``characters`` in the text with the first one. This is much cheaper than a regex."""
    replacement, *others = map(F.lit, characters)
    return reduce(lambda acc, char: F.replace(acc, char, replacement), others, text)


def find_line_violation(line: Column, rules: QualityRules) -> Column:
    """Return the first of :data:`LINE_VIOLATIONS` that applies to a line, or null. Blank lines always pass."""
    separator_count = (
        F.size(F.split(_normalize_chars(line, _SEPARATORS), rf"\{_SEPARATORS[0]}")) - 1
    )
    noise_count = F.regexp_count(line, F.lit(f"[{_NOISE_CHARS}]"))
    has_boilerplate = let(
        F.lower(line),
        lambda text: reduce(or_, map(text.contains, rules.boilerplate), F.lit(False)),
    )
    lacks_punctuation = ~line.rlike(f"[{_SENTENCE_MARKS}]") & line.rlike(
        _NON_BLANK_PATTERN
    )

    def classify_line(length: Column) -> Column:
        return (
            F.when(
                separator_count
                >= F.greatest(F.lit(2), length / rules.menu_entry_chars),
                "navigation",
            )
            .when((length <= rules.notice_chars) & has_boilerplate, "boilerplate")
            .when(
                noise_count > F.greatest(F.lit(2), rules.max_noise_share * length),
                "punctuation",
            )
            .when((length < rules.fragment_chars) & lacks_punctuation, "punctuation")
        )

    return let(F.length(line), classify_line)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def filter_sorted(ordered: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            return (key(value) == key(F.get(ordered, i - 1))) | (
                key(value) == key(F.get(ordered, i + 1))
            )

        return F.filter(ordered, has_duplicate_key)

    return let(F.sort_array(values), filter_sorted)


def _hash_windows(words: Column) -> Column:
    """Compute a 60-bit hash of each five-word window from per-word checksums."""

    def combine_checksums(checksums: Column) -> Column:
        def update_hashes(hashes: Column, offset: int) -> Column:
            next_checksums = F.slice(checksums, offset + 1, F.size(checksums))
            return F.zip_with(
                hashes,
                next_checksums,
                lambda acc, checksum: F.shiftleft(acc, 7).bitwiseXOR(checksum),
            )

        return F.slice(
            reduce(update_hashes, range(1, _WINDOW_WORDS), checksums),
            1,
            F.size(checksums) - _WINDOW_WORDS + 1,
        )

    return let(F.transform(words, F.crc32), combine_checksums)


def _find_repeat_candidates(hashes: Column) -> Column:
    """Return the start indices of possibly repeated windows, or null if all hashes are distinct.

    Each hash and start index is packed into a single integer for sorting.
    """
    packed = F.transform(
        hashes, lambda value, start: F.shiftleft(value % _HASH_PRIME, 32) + start
    )
    duplicates = _filter_duplicates_by_key(packed, lambda x: F.shiftright(x, 32))
    return F.when(
        _count_duplicates(hashes) > 0,
        F.transform(duplicates, lambda x: x.bitwiseAND(0x7FFFFFFF).cast("int")),
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by five-word windows that occur more than once.

    Hashing filters out most windows. The candidates are compared by their words, so collisions do not affect the count.
    """

    def build_window(start: Column) -> Column:
        # Inside a lambda, slice() would copy the whole array for every window.
        window_text = F.concat_ws(
            " ", *(words[start + i] for i in range(_WINDOW_WORDS))
        )
        return F.struct(window_text.alias("words"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0).cast("long"), lambda acc, x: acc + x)

    repeats = _filter_duplicates_by_key(
        F.transform(let(_hash_windows(words), _find_repeat_candidates), build_window),
        itemgetter("words"),
    )
    return F.coalesce(
        F.when(
            F.size(words) > _WINDOW_WORDS,
            let(F.sort_array(repeats["start"]), count_covered),
        ),
        F.lit(0),
    )


def _counts(text: Column) -> Column:
    def build_counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN))
            .cast("long")
            .alias("n_symbols"),
            let(
                F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(_NON_BLANK_PATTERN)
                ),
                _count_duplicates,
            ).alias("n_dup_lines"),
            count_repeated_words(words).alias("n_repeat_words"),
        )

    return let(
        F.array_remove(F.split(_normalize_chars(text, _WHITESPACE_CHARS), " "), ""),
        build_counts,
    )


def _build_cleaning_expr(text: Column, rules: QualityRules) -> Column:
    def filter_lines(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line["fault"].isNull())["text"]
        return F.struct(
            F.array_join(valid_lines, "\n").alias("text"),
            F.array_compact(lines["fault"]).alias("faults"),
        )

    def annotate_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), find_line_violation(line, rules).alias("fault")
        )

    return let(F.transform(F.split(text, "\n"), annotate_line), filter_lines)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each full ``text`` line by line, and flag whether to keep the document.

    Adds metrics for the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed`` (too short or too repetitive). Also adds the cleaning results:
    a line count per violation type, ``clean_text``, ``lost_share`` and the ``kept`` flag.

    A text with no violations is returned unchanged. A null text is treated as empty and rejected.
    The cost per text is O(n log n) in its number of words.
    """
    text = F.coalesce("text", F.lit(""))

    def evaluate_document(parts: Column) -> Column:
        counts = parts["counts"]
        clean_text = parts["cleaning"]["text"]
        violations = parts["cleaning"]["faults"]
        n_words = counts["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        lost_share = (F.length(text) - F.length(clean_text)) / F.greatest(
            F.length(text), F.lit(1)
        )
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return F.struct(
            *(counts[name].alias(name) for name in metric_names),
            base_failed.alias("base_failed"),
            (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
            *(
                (F.size(violations) - F.size(F.array_remove(violations, name))).alias(
                    f"n_{name}_lines"
                )
                for name in LINE_VIOLATIONS
            ),
            lost_share.alias("lost_share"),
            clean_text.alias("clean_text"),
        )

    parts = F.struct(
        _counts(text).alias("counts"),
        _build_cleaning_expr(text, rules).alias("cleaning"),
    )
    return with_struct_fields(docs, let(parts, evaluate_document))


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line counts, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).drop("text", "clean_text")


WORD_AND_LINE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeats AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
                 unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS five
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeats, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

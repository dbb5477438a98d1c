"""Brute-force reference implementation of spelling variants: enumerate and look up every edit of every word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable


def extract_letter_runs(text: str | None) -> list[str]:
    """Return the maximal runs of Latin letters, lowercasing only ASCII letters."""
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def generate_single_edits(word: str, alphabet: Iterable[str]) -> set[str]:
    """Return all strings that are one insertion, deletion or substitution away from a word."""
    replacements = ["", *alphabet]
    edit_spans = (
        (start, length) for start in range(len(word) + 1) for length in (0, 1)
    )
    return {
        word[:start] + replacement + word[start + length :]
        for start, length in edit_spans
        for replacement in replacements
    } - {word}


def compute_reference_groups(occurrences: Iterable[str]) -> dict[str, tuple]:
    """Map each eligible word to (word, canonical form, root, count, neighbor count, canonical form's count)."""
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 7 and n >= 2
    }
    letters_by_length: dict[int, set[str]] = {}
    for word in counts:
        for length in (len(word) - 1, len(word)):
            letters_by_length.setdefault(length, set()).update(word)
    neighbors = {
        word: generate_single_edits(word, letters_by_length[len(word)]) & counts.keys()
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda neighbor: (-counts[neighbor], neighbor))
        for word, candidates in neighbors.items()
        if candidates
    }
    canonical_forms = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return {
        word: (
            word,
            canonical_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, n in counts.items()
    }

"""Hot keys of the logs, detected once and shared with every operator that groups rows derived from them.

Without precomputed hot keys, an operator has to sample its input, and so must materialize an expensive
input first. With a profile it reads that input once, and a run samples each log once for all its stages.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame

from shelfwatch.operators.skew import HotKeys, sample_hot_keys
from shelfwatch.vocabulary import (
    CHECK_KEY,
    ITEM_KEY,
    LISTING_KEY,
    RULE_KEY,
    SHELF_DATE_KEY,
)

GROUPINGS = {
    "tasks": {
        "item": ITEM_KEY,
        "listing": LISTING_KEY,
        "shelf_date": SHELF_DATE_KEY,
        "rule": RULE_KEY,
    },
    "checks": {
        "check": CHECK_KEY,
        "listing": LISTING_KEY,
        "shelf_date": SHELF_DATE_KEY,
    },
    "reports": {"item": ITEM_KEY, "listing": LISTING_KEY},
    "stock": {"item": ITEM_KEY},
}
"""The grouping keys that the stages use for each log."""


class SkewProfile:
    """Samples each log on first use to detect hot keys for all of its groupings.

    Args:
        get_log: Returns a log by its view name in :class:`Sources`. If omitted, hot keys are unknown.
    """

    def __init__(self, get_log: Callable[[str], DataFrame] | None = None):
        self._log_named = get_log
        self._found: dict[str, list[HotKeys]] = {}
        self._locks = {log: Lock() for log in GROUPINGS}

    def hot(self, keys: Sequence[str], *logs: str) -> HotKeys | None:
        """Return the values of ``keys`` that are hot in any of the logs, or ``None`` if unknown."""
        if self._log_named is None:
            return None
        return reduce(
            operator.or_,
            (
                self._sampled(log)[list(GROUPINGS[log].values()).index(keys)]
                for log in logs
            ),
        )

    def _sampled(self, log: str) -> list[HotKeys]:
        with self._locks[log]:
            if log not in self._found:
                self._found[log] = sample_hot_keys(
                    self._log_named(log), list(GROUPINGS[log].values())
                )
        return self._found[log]


NO_PROFILE = SkewProfile()

"""Shared test fixtures."""

from __future__ import annotations

import pytest

from shelfwatch.operators.sizing import SMALL_BYTES_SETTING
from shelfwatch.operators.skew import HOT_ROWS_SETTING
from shelfwatch.session import default_setting, build_local_session
from tests.tangled_logs import generate_random_logs


@pytest.fixture(scope="session")
def spark():
    """Provide a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    session = build_local_session(
        8,
        settings={
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "4",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def large_inputs(spark):
    """Lower the input size and hot-key thresholds to force the query plans intended for a cluster."""
    with default_setting(spark, SMALL_BYTES_SETTING, 0), default_setting(
        spark, HOT_ROWS_SETTING, 2
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("large_inputs")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory):
    """Provide a directory of small source tables with many ties, nulls, duplicates and late-arriving rows."""
    return generate_random_logs(seed=1).write(tmp_path_factory.mktemp("tangled"))

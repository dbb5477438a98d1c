"""Enrich rows with article, department and store names for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.labels import (
    article_id,
    department_name,
    item_key,
    store_name,
)
from shelfwatch.operators.sizing import broadcast_if_small
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import ITEM_KEY, STORE_KEY

LABEL_COLUMNS = [
    "article_name",
    "department_name",
    "store_name",
    "article_id",
    "item_key",
]

_DEPARTMENT_KEY = ["country_code", "department_no"]


def with_labels(rows: DataFrame, sources: Sources, one_each: bool = False) -> DataFrame:
    """Left join the dimension tables and add :data:`LABEL_COLUMNS`. Unmatched rows get null names.

    The joins fan out if a department has multiple rows or a store has multiple names.

    Args:
        one_each: Keep only the alphabetically first name per join key to prevent fan-out.
    """
    departments = sources.departments.select(
        *_DEPARTMENT_KEY, department_name().alias("department_name")
    )
    stores = sources.store_labels.select(*STORE_KEY, store_name().alias("store_name"))
    if one_each:
        departments = departments.groupBy(*_DEPARTMENT_KEY).agg(
            F.min("department_name").alias("department_name")
        )
        stores = stores.groupBy(*STORE_KEY).agg(F.min("store_name").alias("store_name"))
    else:
        stores = stores.distinct()
    return (
        rows.join(
            broadcast_if_small(sources.articles), ["country_code", "article_no"], "left"
        )
        .join(broadcast_if_small(departments), _DEPARTMENT_KEY, "left")
        .join(broadcast_if_small(stores), STORE_KEY, "left")
        .withColumns({"article_id": article_id(), "item_key": item_key()})
        .select(*rows.columns, *LABEL_COLUMNS)
    )


def labelled_reports(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the distinct reported item days with article, department and store labels and composite keys."""
    sources = Sources(spark, data_dir, run.countries)
    return with_labels(
        sources.reports.select(
            *ITEM_KEY, "sub_article_no", "missing_date", "department_no"
        ).distinct(),
        sources,
    )

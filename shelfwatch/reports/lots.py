"""Reports on related lots: recall groups across stores and replacement chains within a store."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import seconds_interval
from shelfwatch.operators.graph import connected_components, resolve_successor_chains
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.sizing import materialize_if_large
from shelfwatch.operators.skew import lookup
from shelfwatch.operators.temporal import asof_join
from shelfwatch.operators.versions import VERSION_ORDER
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import stored
from shelfwatch.vocabulary import (
    ARTICLE_COLUMNS,
    TASK_SHUFFLE_KEY,
    ITEM_KEY,
    SHELF_DATE_KEY,
    STORE_KEY,
    TASK_KEY,
)

REPLACEMENT_HOURS = 168

_DIGEST_CHARS = 64


def _normalize_lot_number() -> Column:
    """Trim and ASCII-uppercase the lot number, hashing values of 64 or more characters with SHA-256.

    Unhashed values are shorter than a digest, so they cannot collide with one.
    """
    lot_no = F.translate(F.trim("lot_no"), ascii_lowercase, ascii_uppercase)
    return F.when(F.length(lot_no) < _DIGEST_CHARS, lot_no).otherwise(
        F.sha2(lot_no, 256)
    )


def lot_recall_groups(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group tasks that may refer to the same goods, to scope a recall across a country's stores.

    Tasks are linked if they share an article and lot number (ignoring surrounding spaces and ASCII
    case), or a listing and best-before date. Each group is a connected component identified by
    its minimum task key.
    """
    tasks = Sources(spark, data_dir, run.countries).tasks.withColumn(
        "node", F.struct(*TASK_KEY)
    )
    lot_links = tasks.select(
        "node", "country_code", "article_no", _normalize_lot_number().alias("lot")
    ).where("lot != ''")
    date_links = tasks.select("node", *SHELF_DATE_KEY).dropna()
    links = union_by_name(lot_links, date_links)
    components = connected_components(
        links.select("node", F.struct(*links.columns[1:]).alias("link"))
    )

    members = materialize_if_large(
        tasks.select("node")
        .distinct()
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    group_sizes = members.groupBy("root").agg(
        F.count("*").alias("group_tasks"),
        F.count_distinct("node.store_no").alias("group_stores"),
    )
    return lookup(members, group_sizes, ["root"], "inner").selectExpr(
        "node.*",
        "root.store_no AS group_store_no",
        "root.task_id AS group_task_id",
        "group_tasks",
        "group_stores",
    )


def lot_replacement_chains(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Resolve each lot's replacement chain, returning its direct successor and the last lot in the chain.

    A lot's successor is the first lot created for the same item within a week after the lot's first deletion.
    """
    tasks = Sources(spark, data_dir, run.countries).tasks
    lifetimes = materialize_if_large(
        tasks.groupBy(*TASK_SHUFFLE_KEY)
        .agg(
            F.min(F.struct(*VERSION_ORDER, *ARTICLE_COLUMNS)).alias("first"),
            F.expr("min(if(is_deleted, changed_at, NULL)) AS ended_at"),
        )
        .selectExpr(
            *TASK_KEY,
            *(f"first.{name}" for name in ARTICLE_COLUMNS),
            "first.changed_at AS started_at",
            "ended_at",
        )
    )
    successor_candidates = asof_join(
        lifetimes.drop("started_at"),
        lifetimes.drop("ended_at"),
        ITEM_KEY,
        at="ended_at",
        event_time="started_at",
        values={"following": F.struct("task_id", "started_at")},
        ties=[F.desc("task_id")],
        forward=True,
        strict=True,
    )
    in_replacement_period = F.col("following.started_at") <= F.col(
        "ended_at"
    ) + seconds_interval(REPLACEMENT_HOURS * 3600)
    lots = stored(
        successor_candidates.select(
            F.struct(*TASK_KEY).alias("node"),
            F.when(
                in_replacement_period, F.struct(*STORE_KEY, "following.task_id")
            ).alias("successor"),
            "ended_at",
        )
    )
    chains = materialize_if_large(
        lots.drop("ended_at").join(resolve_successor_chains(lots), "node")
    )
    return lookup(
        chains,
        lots.selectExpr("node AS last", "ended_at AS chain_ended_at"),
        ["last"],
        "inner",
    ).selectExpr(
        "node.*",
        "successor.task_id AS next_task_id",
        "last.task_id AS last_task_id",
        "hops",
        "chain_ended_at",
    )

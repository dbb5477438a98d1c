"""Transformations for the check log: derive each check's steps and recover missing checks from open carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of, seconds_interval
from shelfwatch.functions.labels import classify_check_creator
from shelfwatch.functions.predicates import (
    arrived_between,
    by_staff,
    is_actioned,
    is_carted,
    is_not_found,
    in_date_range,
)
from shelfwatch.operators.dimensions import with_local_time
from shelfwatch.operators.groups import GroupedRows, Lead
from shelfwatch.operators.temporal import asof_join
from shelfwatch.operators.versions import (
    VERSION_ORDER,
    get_first_version,
    get_latest_version,
)
from shelfwatch.plans.tasks import key_by_task
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.profile import NO_PROFILE, SkewProfile
from shelfwatch.vocabulary import (
    CHECK_SHUFFLE_KEY,
    TASK_SHUFFLE_KEY,
    CHECK_KEY,
    SHELF_DATE_KEY,
    TASK_KEY,
)

_LOCAL_ORDER = ["check_local", "ingested_at", "changed_at"]


def get_first_open_and_done(checks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per check, with its first ``OPEN`` and first ``DONE`` version.

    The versions are returned as the structs ``opened`` and ``done``, which are null if there is no
    such version. Each contains ``changed_at``, ``quantity`` and the given columns.
    """
    version = F.struct(*VERSION_ORDER, "quantity", *columns)
    status = F.col("status")
    return (
        checks.where(status.isin("OPEN", "DONE"))
        .groupBy(*CHECK_SHUFFLE_KEY)
        .agg(
            F.min(F.when(status == "OPEN", version)).alias("opened"),
            F.min(F.when(status == "DONE", version)).alias("done"),
        )
    )


def get_shelf_check_results(checks: DataFrame) -> DataFrame:
    """Return the first check versions in which staff carted the lot (``not_found`` = 0) or did not find it (1)."""
    not_found_flag = F.when(is_not_found(), 1).when(is_carted(), 0)
    return (
        get_first_version(checks, CHECK_KEY)
        .withColumn("not_found", not_found_flag)
        .where(by_staff())
        .dropna(subset="not_found")
    )


def localize_checks(checks: DataFrame, time_zones: DataFrame, run: Run) -> DataFrame:
    """Filter check versions to the run's date window and supported countries, and add the local time ``check_local``."""
    in_window_df = checks.where(
        arrived_between(run.first_day) & in_date_range("created_at", last=run.last_day)
    )
    return with_local_time(in_window_df, time_zones, "check_local")


def build_check_steps(checks: DataFrame) -> DataFrame:
    """Deduplicate each check's versions into a sequence of steps, ordered by ``check_local``.

    Keeps the first version of each status, then the latest of those per day and ``kind``:
    ``checked`` (carted or not found), ``actioned``, or null. Each step is numbered and
    includes the previous and next status.
    """
    kind = F.when((F.col("status") == "OPEN") | is_not_found(), "checked").when(
        is_actioned(), "actioned"
    )
    # After this deduplication, each check has at most one row per status.
    first_per_status_df = (
        get_first_version(checks, [*CHECK_KEY, "status"], _LOCAL_ORDER)
        .withColumns({"kind": kind, "check_day": day_of("check_local")})
        .repartition(*CHECK_SHUFFLE_KEY)
    )
    check_window = Window.partitionBy(*CHECK_SHUFFLE_KEY).orderBy(*_LOCAL_ORDER)
    return get_latest_version(
        first_per_status_df, [*CHECK_KEY, "check_day", "kind"], _LOCAL_ORDER
    ).withColumns(
        {
            "step_no": F.row_number().over(check_window),
            "previous_status": F.lag("status").over(check_window),
            "next_status": F.lead("status").over(check_window),
            "next_quantity": F.lead("quantity").over(check_window),
        }
    )


def with_next_status(checks: DataFrame, profile: SkewProfile = NO_PROFILE) -> DataFrame:
    """Deduplicate each check's versions and add ``next_status``, ordered by local time."""
    return (
        GroupedRows.of(checks, CHECK_KEY, profile.hot(CHECK_KEY, "checks"))
        .ordered(_LOCAL_ORDER)
        .scan(following=Lead(F.struct(*VERSION_ORDER, "status")))
        .rows()
        .where(
            "NOT (following.changed_at <=> changed_at AND following.ingested_at <=> ingested_at)"
        )
        .withColumn("next_status", F.col("following.status"))
        .drop("following")
    )


def recover_deleted_tasks(
    tasks: DataFrame, checks: DataFrame, profile: SkewProfile = NO_PROFILE
) -> DataFrame:
    """Infer a check step for deleted tasks that have no check, using another check's open cart.

    When a lot is added to a cart that already holds the same article and date, the store system
    updates that cart and deletes the task. Each task is therefore joined to the latest check version for
    its listing and date, as of one second after ``first_local``. An open version within one second of
    ``first_local`` means the lot was added to the cart; an earlier open version means it was not found.

    Returns:
        Tasks that match an open cart, with the matched version as ``cart`` and the inferred check ``step``.
    """
    version = F.struct(
        "check_id", *VERSION_ORDER, "status", "check_local", "quantity", "created_by"
    )
    joined_df = asof_join(
        tasks,
        checks,
        SHELF_DATE_KEY,
        at=F.col("first_local") + seconds_interval(1),
        event_time="check_local",
        values={"cart": version},
        ties=[F.desc_nulls_last("status"), "ingested_at", "changed_at", "check_id"],
        hot=profile.hot(SHELF_DATE_KEY, "tasks", "checks"),
    )
    carted_step = F.expr(
        "struct(cart.status, cart.check_id, cart.check_local, cart.quantity, cart.created_by AS checked_by)"
    )
    not_found_step = F.expr(
        "struct('DONE' AS status, string(NULL) AS check_id, first_local AS check_local,"
        " CAST(0 AS decimal(18,3)) AS quantity, changed_by AS checked_by)"
    )
    is_simultaneous = F.col("cart.check_local") >= F.col(
        "first_local"
    ) - seconds_interval(1)
    step = F.when(is_simultaneous, carted_step).otherwise(not_found_step)
    return joined_df.where("cart.status = 'OPEN'").withColumn("step", step)


def check_sequence(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Deduplicate the check log into each check's steps in local time, with the previous and next status."""
    sources = Sources(spark, data_dir, run.countries)
    return build_check_steps(
        localize_checks(sources.checks, sources.zones, run)
    ).select(
        *CHECK_KEY,
        "step_no",
        "status",
        "quantity",
        "check_local",
        "kind",
        "previous_status",
        "next_status",
        "next_quantity",
        classify_check_creator("created_by").alias("creator_class"),
    )


def recovered_checks(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Match deleted tasks that have no check to an open cart with the same article and date."""
    sources = Sources(spark, data_dir, run.countries)
    unmatched_tasks_df = (
        sources.tasks.groupBy(*TASK_SHUFFLE_KEY)
        .agg(
            F.min(
                F.struct(*VERSION_ORDER, "sub_article_no", "best_before", "changed_by")
            ).alias("first"),
            F.max(F.struct(*VERSION_ORDER, "is_deleted")).alias("last"),
        )
        .where("last.is_deleted")
        .select(*TASK_KEY, "first.*")
        .join(
            key_by_task(sources.checks).select(*TASK_SHUFFLE_KEY).distinct(),
            TASK_KEY,
            "left_anti",
        )
    )
    tasks = with_local_time(unmatched_tasks_df, sources.zones, "first_local")
    return recover_deleted_tasks(
        tasks, localize_checks(sources.checks, sources.zones, run)
    ).select(*TASK_KEY, "step.*")

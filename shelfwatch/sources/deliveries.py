"""Ingestion of each country's delivered files into typed tables."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.config import Run
from shelfwatch.functions.clocks import day_of
from shelfwatch.functions.predicates import arrived_between
from shelfwatch.operators.sets import union_by_name
from shelfwatch.sources.catalog import parse_temporal_columns
from shelfwatch.sources.files import Folder, limit_listing_parallelism
from shelfwatch.sources.schemas import SCHEMAS
from shelfwatch.sources.scratch import scratch_scope, stored
from shelfwatch.sources.tables import Table, empty_frame

# The columns of a stock file, in order. The country comes from the partition directory.
STOCK_FILE_SCHEMA = StructType(
    [field for field in SCHEMAS["stock_events"] if field.name != "country_code"]
)


def read_task_files(
    spark: SparkSession, folder: str, countries: Collection[str], run: Run
) -> DataFrame:
    """Read the typed task versions in the run's window from JSON Lines files partitioned as::

        <folder>/country_code=RO/arrival_month=2025-03/

    Partitions for other countries and earlier months are pruned. A malformed record fails the job.
    """
    root = Folder(spark, folder)
    schema = SCHEMAS["task_versions"]
    paths = []
    for partition in root.glob("country_code=*/arrival_month=*"):
        country, month = (
            unquote(segment.partition("=")[2]) for segment in partition.split("/")
        )
        if country in countries and month >= f"{run.first_day:%Y-%m}":
            paths.append(f"{root.path}/{partition}")
    if not paths:
        return parse_temporal_columns(empty_frame(spark, schema))
    with limit_listing_parallelism(spark):
        records = (
            spark.read.schema(schema)
            .options(basePath=root.path, mode="FAILFAST", encoding="UTF-8")
            .json(paths)
        )
    return parse_temporal_columns(
        records.select(schema.names).where(arrived_between(run.first_day))
    )


def load_task_files(
    spark: SparkSession,
    folder: str,
    countries: Collection[str],
    run: Run,
    table_path: str,
) -> DataFrame:
    """Write the result of :func:`read_task_files` to a table partitioned by country, and return its rows."""
    table = Table(spark, table_path, ["country_code"], regroup=False)
    table.replace(
        read_task_files(spark, folder, countries, run).withColumn(
            "arrival_date", day_of("partition_time")
        ),
        run.partitions,
    )
    return table.read()


def parse_stock_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines (``value``) against the stock schema, adding the fields and ``is_readable``.

    Header lines are dropped. ``is_readable`` is false if a field cannot be parsed as its type or the
    quantity is missing; successfully parsed fields are still returned.
    """
    schema_ddl = f"{STOCK_FILE_SCHEMA.toDDL()}, unparsed string"
    fields = F.from_csv("value", schema_ddl, {"columnNameOfCorruptRecord": "unparsed"})
    return (
        lines.where(F.col("value") != ",".join(STOCK_FILE_SCHEMA.names))
        .withColumn("fields", fields)
        .selectExpr(
            "country_code",
            *(f"fields.{name}" for name in STOCK_FILE_SCHEMA.names),
            "value AS raw_line",
            "fields.unparsed IS NULL AND fields.total_quantity IS NOT NULL AS is_readable",
        )
    )


class StockFileLoader:
    """Loads ``<inbox>/country_code=RO/*.csv`` into a typed table and a quarantine.

    The files that were loaded are remembered, so a load only reads those that are new.
    """

    _LINES = "value string, country_code string"

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str):
        self.spark = spark
        self.inbox = inbox
        self.out_dir = out_dir
        self.events = Table(
            spark, f"{out_dir}/stock_events", ["country_code"], regroup=False
        )
        self.quarantine = Table(spark, f"{out_dir}/quarantine")

    def load(self) -> None:
        """Load new files. After a failure, the next load completes the batch with exactly-once semantics."""
        lines = (
            self.spark.readStream.schema(self._LINES).format("text").load(self.inbox)
        )
        writer = parse_stock_lines(lines).writeStream.option(
            "checkpointLocation", f"{self.out_dir}/_progress"
        )
        writer.trigger(availableNow=True).foreachBatch(
            self._store
        ).start().awaitTermination()

    def _split(self, parsed: DataFrame) -> dict[Table, DataFrame]:
        return {
            self.events: parsed.where("is_readable").select(
                SCHEMAS["stock_events"].names
            ),
            self.quarantine: parsed.where("NOT is_readable").select(
                "country_code", "partition_time", "raw_line"
            ),
        }

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            parsed = stored(
                batch.withColumn("raw_line", F.expr("if(is_readable, NULL, raw_line)")),
                self.spark,
            )
            for table, df in self._split(parsed).items():
                if batch_id > table.current().properties.get("batch_id", -1):
                    table.append(df, batch_id=batch_id)

    def account(self) -> DataFrame:
        """Count loaded and rejected rows per country and arrival day, with the max booking time and sequence number."""
        empty_dfs = self._split(
            parse_stock_lines(empty_frame(self.spark, StructType.fromDDL(self._LINES)))
        )
        loaded, rejected = (
            table.read(or_empty=df.schema) for table, df in empty_dfs.items()
        )
        return (
            union_by_name(loaded, rejected)
            .groupBy("country_code", day_of("partition_time").alias("arrival_date"))
            .agg(
                F.expr("count_if(raw_line IS NULL) AS loaded_rows"),
                F.count("raw_line").alias("rejected_rows"),
                F.max("booked_at").alias("last_booked_at"),
                F.max("sequence_no").alias("max_sequence_no"),
            )
        )

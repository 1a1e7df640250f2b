"""Keep the marts and running totals current as raw files arrive.

Raw ``results`` and ``lap_times`` files land in a folder; each stream reads that
folder with Structured Streaming, joins the new rows to the static lookup
tables exactly as the batch marts do (stream-static inner joins: rows with no
match are dropped, not held back) and writes to a stored table.

Progress lives in the checkpoint folder.  Mart streams write each micro-batch
into its own ``stream_id``/``batch_id`` partition of the target table with dynamic partition
overwrite, so a batch replayed after a failure replaces its own earlier output
and rows are never lost or doubled.  Aggregate streams keep their totals in the
state store (no watermark: late rows for old seasons still update them) and
rewrite the complete, small result table on every batch.

Arriving mart files are checked one by one against the required raw columns and
their types before any row is read; a file that fails is recorded in the reject
folder and left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from racemart.operators import marts, summaries
from racemart.plans.storage import create_table
from racemart.schemas import CIRCUITS_LAPS, GP_RESULTS, RAW_REQUIRED
from racemart.sources.raw import RawTables

# Files taken per micro-batch; bounds the per-batch file checks and batch size.
MAX_FILES_PER_TRIGGER = 100

# Partition columns of a stream's target: which stream, by its checkpoint folder, and which of its batches.
STREAM_COLUMN, BATCH_COLUMN = "stream_id", "batch_id"


def required_schema(raw_name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t) for c, t in RAW_REQUIRED[raw_name].items()])


def read_raw_stream(spark: SparkSession, folder: str, raw_name: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream of the required columns of a raw table's files arriving in ``folder``."""
    return (
        spark.readStream.schema(required_schema(raw_name))
        .option("maxFilesPerTrigger", str(max_files))
        .parquet(folder)
    )


def file_has_columns(spark: SparkSession, path: str, required: dict[str, T.DataType]) -> bool:
    """True when the Parquet file at ``path`` carries every required column and type."""
    fields = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    return all(fields.get(c) == t for c, t in required.items())


LOOKUP_TABLES = ("circuits", "constructors", "statuses", "drivers", "races")


def with_stream(dims: RawTables, raw_name: str, rows: DataFrame) -> RawTables:
    """The lookup tables of ``dims`` with ``rows`` standing in for one raw table."""
    tables = {name: dims.table(name) for name in LOOKUP_TABLES}
    tables[raw_name] = rows
    return RawTables.of(tables)


def create_mart_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create ``table`` for a mart stream unless it exists: the mart columns plus ``stream_id`` and ``batch_id``."""
    if not spark.catalog.tableExists(table.replace("`", "")):
        fields = [*schema.fields, T.StructField(STREAM_COLUMN, T.StringType()), T.StructField(BATCH_COLUMN, T.LongType())]
        create_table(spark, table, T.StructType(fields), partitioned_by=[STREAM_COLUMN, BATCH_COLUMN])


def _mart_stream(
    spark: SparkSession,
    folder: str,
    raw_name: str,
    build: Callable[[RawTables], DataFrame],
    schema: T.StructType,
    dims: RawTables,
    table: str,
    checkpoint: str,
    rejects: str,
) -> StreamingQuery:
    create_mart_table(spark, table, schema)
    required = RAW_REQUIRED[raw_name]
    stream_id = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        files = [unquote(r[0]) for r in batch.distinct().collect()]
        good = [f for f in files if file_has_columns(session, f, required)]
        bad = sorted(set(files) - set(good))
        if bad:
            rejected = session.createDataFrame([(f, batch_id) for f in bad], "file STRING, batch_id LONG")
            rejected.write.mode("overwrite").parquet(f"{rejects.rstrip('/')}/batch_id={batch_id}")
        arrived = session.read.schema(required_schema(raw_name))
        rows = arrived.parquet(*good) if good else session.createDataFrame([], required_schema(raw_name))
        mart = build(with_stream(dims, raw_name, rows))
        out = mart.select("*", F.lit(stream_id).alias(STREAM_COLUMN), F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
        out.write.insertInto(table, overwrite=True)

    # The stream itself reads no column: one of a wrong type would stop it.
    return (
        read_raw_stream(spark, folder, raw_name)
        .select(F.input_file_name().alias("file"))
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_results_to_gp_results(
    spark: SparkSession, folder: str, dims: RawTables, table: str, checkpoint: str, rejects: str
) -> StreamingQuery:
    """Start (or resume) the stream appending new results to the stored results mart."""
    return _mart_stream(spark, folder, "results", marts.gp_results, GP_RESULTS, dims, table, checkpoint, rejects)


def stream_laps_to_circuits_laps(
    spark: SparkSession, folder: str, dims: RawTables, table: str, checkpoint: str, rejects: str
) -> StreamingQuery:
    """Start (or resume) the stream appending new timed laps to the stored lap mart."""
    return _mart_stream(spark, folder, "lap_times", marts.circuits_laps, CIRCUITS_LAPS, dims, table, checkpoint, rejects)


def read_mart_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The stored mart rows without the batch column."""
    return spark.table(table).select(*schema.fieldNames())


def _aggregate_stream(
    spark: SparkSession, aggregated: DataFrame, table: str, checkpoint: str
) -> StreamingQuery:
    columns = aggregated.columns
    if not spark.catalog.tableExists(table.replace("`", "")):
        create_table(spark, table, aggregated.schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.insertInto(table, overwrite=True)

    return (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_points_by_driver_season(
    spark: SparkSession, folder: str, dims: RawTables, table: str, checkpoint: str
) -> StreamingQuery:
    """Running results and points per (driver, season) as results arrive."""
    stream = read_raw_stream(spark, folder, "results")
    gp = marts.gp_results(with_stream(dims, "results", stream))
    return _aggregate_stream(spark, summaries.points_by_driver_season(gp), table, checkpoint)


def stream_best_lap_by_circuit(
    spark: SparkSession, folder: str, dims: RawTables, table: str, checkpoint: str
) -> StreamingQuery:
    """Running fastest lap and lap count per circuit as laps arrive."""
    stream = read_raw_stream(spark, folder, "lap_times")
    laps = marts.circuits_laps(with_stream(dims, "lap_times", stream))
    best = laps.groupBy("circuit").agg(F.min("time_ms").alias("best_ms"), F.count(F.lit(1)).alias("laps"))
    return _aggregate_stream(spark, best, table, checkpoint)


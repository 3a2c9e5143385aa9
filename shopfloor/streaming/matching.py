"""Match downtime events to their runs while both stream in.

An event belongs to a run with its run id that is dated on the event's day or, on a night shift, the
day before. Events may arrive up to ``DAYS_LATE`` days after their date; later ones are
reported at once and never wait. The watermarks bound what is remembered: a run is forgotten
when no event for it can come any more, and an event that is still alone by then is an orphan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.schemas import RAW
from shopfloor.streaming.jobs import run_to_end

#: Days after its date that an event may arrive.
DAYS_LATE = 7
OUT = "event_id string, run_id string, production_date date, status string"


def _read(spark: SparkSession, folder: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)


def match_events(
    spark: SparkSession, events: str, runs: str, out: str, checkpoint: str,
    max_files: int | None = None, max_batches: int | None = None,
):
    """Append every event of the stream to ``out`` once, as ``matched``, ``orphan`` or ``late``.

    ``events`` and ``runs`` are folders of appended Parquet files with the raw columns; events
    also have ``arrived_on``, a date. A row without an ``event_id``, or a run that nothing
    refers to, can be appended to move the time on when no real rows come.
    """
    never = F.col("run_id").isNull() | F.col("production_date").isNull()
    late = F.datediff("arrived_on", "production_date") > DAYS_LATE
    day = F.col("production_date").cast("timestamp")
    wait = f"{DAYS_LATE + 1} days"
    arriving = _read(spark, events, T.StructType([*RAW["downtime_events"], T.StructField("arrived_on", T.DateType())]), max_files)
    arriving = arriving.select("event_id", "run_id", "production_date", F.coalesce(late, F.lit(False)).alias("late"), never.alias("never"))
    at_once = arriving.where("late or never").withColumn("status", F.when(F.col("late"), "late").otherwise("orphan"))
    waiting = arriving.where("not late and not never").withColumn("day", day).withWatermark("day", wait)

    days = F.array(F.col("production_date"), F.date_add("production_date", 1)).cast("array<timestamp>")
    known = _read(spark, runs, RAW["production_runs"], max_files).where("run_id is not null and production_date is not null")
    known = known.select(F.col("run_id").alias("_run"), F.explode(days).alias("_day")).withWatermark("_day", wait)
    known = known.dropDuplicates(["_run", "_day"])  # however many run rows match, an event meets one
    met = waiting.join(known, (F.col("run_id") == F.col("_run")) & (F.col("day") == F.col("_day")), "left")
    met = met.withColumn("status", F.when(F.col("_run").isNull(), "orphan").otherwise("matched"))

    columns = ["event_id", "run_id", "production_date", "status"]
    writer = (
        at_once.select(columns).union(met.select(columns)).writeStream.format("parquet")
        .option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return run_to_end(writer, max_batches)


def read_matches(spark: SparkSession, out: str) -> DataFrame:
    """The events matched so far."""
    return spark.read.schema(OUT).parquet(out).where("event_id is not null")

"""Keep the monitor current from a stream of landed observations.

Row windows and ``lag`` are not available on streaming DataFrames, and a revised
or late month changes every later row of its area, so the detector cannot run
as a streaming aggregation.  Instead each micro-batch (``foreachBatch``):

1. lands its rows under ``landed/batch_id=<id>`` and its bad monthly rows under
   ``quarantine/batch_id=<id>``;
2. writes per-batch landing counts (day, indicator, area) for the volume report;
3. merges its good rows of the two detector indicators into the clean table,
   keeping the highest revision per key (a lower revision arriving later never
   wins), for the area buckets it touches;
4. recomputes the panel, the monitor and the December map frames of those
   buckets and replaces them (dynamic partition overwrite; emptied buckets are
   cleared), and records crisis alerts against the previous crises, which it keeps for that.

No watermark is used and nothing is dropped as late.  Every write of a batch
replaces what an earlier attempt of the same batch wrote, and merges keep the
newest revision.  A replayed batch goes on from the merged rows that its first attempt
wrote in full, so stopping at any point and restarting leads to the same tables.  Merged rows are written to the shared folder before
they replace the clean rows they were read from; the other tables are written once, from the table before them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from pressurewatch import schemas
from pressurewatch.params import DEFAULT_PARAMS, DetectorParams
from pressurewatch.plans import maintenance
from pressurewatch.plans.monitor import crisis_detection
from pressurewatch.sources import ingest, sinks
from pressurewatch.sources import panel as panel_src

CLEAN_ROWS = StructType(schemas.CLEAN_OBSERVATIONS.fields)
VOLUME_PARTIAL = StructType([
    StructField("day", DateType(), True),
    StructField("indicator", StringType(), True),
    StructField("iso2c", StringType(), True),
    StructField("rows", LongType(), True),
])
ALERTS = StructType([
    StructField("code", StringType(), True),
    StructField("country", StringType(), True),
    StructField("date", DateType(), True),
    StructField("alert", StringType(), True),
    StructField("erpi", schemas.MONITOR["erpi"].dataType, True),
    StructField("acc_cc", LongType(), True),
])


def landing_day(ts_col: str = "loaded_at"):
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


class MonitorStream:
    """The micro-batch handler; ``root`` is a folder of the shared workspace."""

    def __init__(self, root: str, catalog: DataFrame, areas: DataFrame,
                 params: DetectorParams = DEFAULT_PARAMS, buckets: int = maintenance.DEFAULT_BUCKETS,
                 detect_crises: bool = True):
        self.root = root.rstrip("/")
        self.codes = panel_src.resolve_indicator_codes(catalog)
        self.areas = areas
        self.params = params.validate()
        self.buckets = buckets
        self.detect_crises = detect_crises

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read_buckets(self, spark: SparkSession, name: str, schema: StructType, touched: list[int]) -> DataFrame:
        path = self.path(name)
        if not sinks.path_exists(spark, path):
            return spark.createDataFrame([], maintenance.with_bucket(schema)).limit(0)  # known to be empty, so no task runs for it
        table = maintenance.read_buckets(spark, path, schema)
        return table.filter(F.col(maintenance.BUCKET).isin(touched))

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise an intermediate of the current batch.  One folder per table is
        reused by every batch (and by a replay), so staging does not grow with the
        stream."""
        path = self.path(f"staging/{name}")
        sinks.write_table(df, path)
        return sinks.read_back(df.sparkSession, path, df.schema)

    def _merged_earlier(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The merged clean rows of this batch, if an earlier attempt wrote them in full.

        That attempt may have stopped while replacing clean buckets, so those can't be merged again.
        """
        path = self.path("staging/clean")
        if not sinks.path_exists(spark, path, "_SUCCESS"):
            return None
        schema = StructType([*maintenance.with_bucket(CLEAN_ROWS).fields, StructField("batch_id", LongType(), True)])
        staged = sinks.read_back(spark, path, schema)
        first = staged.select("batch_id").first()
        return staged if first and first[0] == batch_id else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed_path = self.path(f"landed/batch_id={batch_id}")
        sinks.write_table(batch.select(*[f.name for f in schemas.OBSERVATIONS.fields]), landed_path)
        landed = sinks.read_back(spark, landed_path, schemas.OBSERVATIONS)

        sinks.write_table(ingest.quarantine(landed), self.path(f"quarantine/batch_id={batch_id}"))
        volume = landed.groupBy(landing_day().alias("day"), "indicator", "iso2c").agg(F.count(F.lit(1)).alias("rows"))
        volume = sinks.publish(volume, self.path(f"volume/batch_id={batch_id}"), VOLUME_PARTIAL)

        if not self.detect_crises:
            return
        good = panel_src.scoped_good_rows(landed, self.codes)
        # The counts tell the areas, without another pass over the landed rows.
        counted = volume.filter(F.col("indicator").isin(self.codes["e"] + self.codes["fx"]) & (F.col("iso2c") != ""))
        touched = maintenance.touched_buckets(counted, "iso2c", self.buckets)
        if not touched:
            return
        bucket = maintenance.area_bucket("iso2c", self.buckets)

        incoming = good.select(*[f.name for f in CLEAN_ROWS.fields])
        merged = self._merged_earlier(spark, batch_id)
        if merged is None and not sinks.path_exists(spark, self.path("clean")):
            merged = ingest.newest_vintage(incoming).withColumn(maintenance.BUCKET, bucket)
        elif merged is None:
            existing = self._read_buckets(spark, "clean", CLEAN_ROWS, touched).drop(maintenance.BUCKET)
            merged = ingest.newest_vintage(existing.unionByName(incoming)).withColumn(maintenance.BUCKET, bucket)
            merged = self._stage(merged.withColumn("batch_id", F.lit(batch_id).cast("long")), "clean")
        merged = self._replace(merged, "clean", touched, CLEAN_ROWS)

        panel = panel_src.panel_from_clean(merged, self.codes)
        panel = panel.withColumn(maintenance.BUCKET, maintenance.area_bucket("code", self.buckets))
        panel = self._replace(panel, "panel", touched, schemas.PANEL)

        before = self._crises_before(spark, batch_id, touched)
        monitor = crisis_detection(panel, self.areas, self.params, keep=(maintenance.BUCKET,))
        monitor = self._replace(monitor, "monitor", touched, schemas.MONITOR)
        alerts_path = self.path(f"alerts/batch_id={batch_id}")
        if not sinks.path_exists(spark, alerts_path, "_SUCCESS"):
            sinks.write_table(crisis_alerts(before, monitor), alerts_path)

        frames = monitor.filter(F.col("month") == 12).select(
            "code", "country", "year", F.col("acc_cc").alias("Currency_Crisis"), maintenance.BUCKET)
        maintenance.write_buckets(frames, self.path("world_map"), touched, schemas.MAP_FRAMES)

    def _replace(self, rows: DataFrame, name: str, touched: list[int], schema: StructType) -> DataFrame:
        """Replace the touched buckets of a table and return them read back."""
        maintenance.write_buckets(rows, self.path(name), touched, schema)
        return self._read_buckets(rows.sparkSession, name, schema, touched)

    def _crises_before(self, spark: SparkSession, batch_id: int, touched: list[int]) -> DataFrame:
        """Crises stored before this batch.  They are written, since a replay may find the monitor replaced already."""
        path = self.path(f"crises_before/batch_id={batch_id}")
        if not sinks.path_exists(spark, path, "_SUCCESS"):
            stored = self._read_buckets(spark, "monitor", schemas.MONITOR, touched)
            sinks.write_table(stored.filter(F.col("cc") == 1).select("code", "date", "cc"), path)
        return sinks.read_back(spark, path, StructType([schemas.MONITOR[c] for c in ("code", "date", "cc")]))


def crisis_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """'new' for months that became crises, 'retracted' for crises that no longer are."""
    key = ["code", "date"]
    old = before.filter(F.col("cc") == 1).select(*key, F.lit(1).alias("_old"))
    new = after.filter(F.col("cc") == 1).select(*key, "country", "erpi", "acc_cc", F.lit(1).alias("_new"))
    both = new.join(old, key, "full_outer")
    alert = F.when(F.col("_old").isNull(), F.lit("new")).when(F.col("_new").isNull(), F.lit("retracted"))
    return both.select(*key, "country", alert.alias("alert"), "erpi", "acc_cc").filter(
        F.col("alert").isNotNull()).select("code", "country", "date", "alert", "erpi", "acc_cc")


def observation_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed observations as a stream with the declared schema.

    ``source`` is a folder of Parquet files, or a single Parquet file (then its
    folder is watched for files of that name).
    """
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = source[len("file:"):] if source.startswith("file:") else source
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run(spark: SparkSession, source: str, root: str, catalog: DataFrame, areas: DataFrame,
        params: DetectorParams = DEFAULT_PARAMS, max_files_per_trigger: int | None = None,
        buckets: int = maintenance.DEFAULT_BUCKETS, detect_crises: bool = True) -> None:
    """Process everything landed so far (``availableNow``), resuming from the checkpoint."""
    handler = MonitorStream(root, catalog, areas, params, buckets, detect_crises)
    query = (
        observation_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def monitor_table(spark: SparkSession, root: str) -> DataFrame:
    return _bucketed(spark, f"{root}/monitor", schemas.MONITOR)


def panel_table(spark: SparkSession, root: str) -> DataFrame:
    return _bucketed(spark, f"{root}/panel", schemas.PANEL)


def world_map_table(spark: SparkSession, root: str) -> DataFrame:
    return _bucketed(spark, f"{root}/world_map", schemas.MAP_FRAMES)


def _bucketed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return maintenance.read_buckets(spark, path, schema).drop(maintenance.BUCKET)


def _per_batch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).option("basePath", path).parquet(path)
    return table.select(*[f.name for f in schema.fields])


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return _per_batch(spark, f"{root}/quarantine", schemas.QUARANTINE)


def alerts_table(spark: SparkSession, root: str) -> DataFrame:
    with_batch = StructType(ALERTS.fields + [StructField("batch_id", LongType(), True)])
    return _per_batch(spark, f"{root}/alerts", with_batch)


def landing_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct areas per (landing day, indicator), summed over batches."""
    partials = _per_batch(spark, f"{root}/volume", VOLUME_PARTIAL)
    per_area = partials.groupBy("day", "indicator", "iso2c").agg(F.sum("rows").alias("rows"))
    return per_area.groupBy("day", "indicator").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("iso2c").alias("areas"))

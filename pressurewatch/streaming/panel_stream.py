"""Keep the newest-vintage panel current from a stream of landed observations.

Spark's state store holds the newest value and revision of every area and month, so a lower
revision that arrives later changes nothing.  Each batch writes only the months that it touched, to
a folder of its own; the panel is the last written row of every month.  A batch that runs again
after a stop replaces its folder.  Nothing is dropped as late, so the state grows with the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pressurewatch import schemas
from pressurewatch.sources import panel, sinks
from pressurewatch.streaming.monitor_stream import observation_stream
from pressurewatch.workspace import session_settings

#: Keeps the state on the executors' disks instead of in their heap.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def run(spark: SparkSession, source: str, root: str, catalog: DataFrame, max_files_per_trigger: int | None = None) -> None:
    """Process everything landed so far, resuming from the checkpoint below ``root``."""
    codes = panel.resolve_indicator_codes(catalog)
    good = panel.scoped_good_rows(observation_stream(spark, source, max_files_per_trigger), codes)

    def write(changed: DataFrame, batch_id: int) -> None:
        sinks.write_table(changed, f"{root}/changes/batch_id={batch_id}")

    with session_settings(spark, STATE_STORE):
        query = (
            panel.panel_from_good_rows(good, codes)
            .writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def latest_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel after all batches; empty before the first one."""
    path = f"{root}/changes"
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], schemas.PANEL)
    schema = StructType([*schemas.PANEL.fields, StructField("batch_id", LongType(), True)])
    last = spark.read.schema(schema).parquet(path).groupBy("code", "year", "month").agg(
        F.max_by(F.struct("e", "fx"), "batch_id").alias("last"))
    return last.select("code", "year", "month", "last.e", "last.fx")

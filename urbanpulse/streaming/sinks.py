"""Stream sinks and their readers.

Micro-batch sinks write each batch to a folder named by its batch id with
``overwrite``: a batch replayed after a failure rewrites the same folder, so
every sink is exactly-once together with the query's checkpoint.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger("urbanpulse.streaming")


class state_partitions:
    """Run a query's first start with ``n`` shuffle partitions.

    A stateful stream fixes its state-store partition count at its first
    start (it is kept in the checkpoint), so it is chosen explicitly here,
    and the session setting is restored afterwards.
    """

    def __init__(self, spark, n: int | None):
        self.spark, self.n, self.old = spark, n, None

    def __enter__(self):
        if self.n:
            self.old = self.spark.conf.get("spark.sql.shuffle.partitions")
            self.spark.conf.set("spark.sql.shuffle.partitions", str(self.n))
        return self

    def __exit__(self, *exc):
        if self.n:
            self.spark.conf.set("spark.sql.shuffle.partitions", self.old)
        return False


@contextmanager
def state_on_disk(spark: SparkSession):
    """Start a stateful query whose state lies on disk (RocksDB) and is copied to its checkpoint.

    Keys are looked up there behind Bloom filters, so a set of keys that is kept
    for good takes disk space but no growing memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    old = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        with state_partitions(spark, default_state_partitions(spark)):
            yield
    finally:
        spark.conf.set(key, old)


def default_state_partitions(spark) -> int:
    """One state partition per core the cluster offers."""
    return max(1, spark.sparkContext.defaultParallelism)


def _trigger(writer, trigger):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def write_lake(stream: DataFrame, path: str, checkpoint: str, trigger=None,
               name: str | None = None) -> StreamingQuery:
    """Checkpointed append of a stream to a Parquet folder (the file sink's log makes it exact)."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def batch_table_writer(path: str, partition_cols=None):
    """A foreachBatch function writing each batch to ``path/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.parquet(f"{path}/batch={batch_id}")
    return write


def logged(write, what: str):
    """Wrap a batch writer so a failing store is logged.

    The failure still ends the query before its checkpoint moves on, so a
    restart writes the batch that is missing.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        try:
            write(batch, batch_id)
        except Exception:
            log.exception("%s: batch %d was not written; a restart writes it", what, batch_id)
            raise
    return run


def write_batches(stream: DataFrame, path: str, checkpoint: str, trigger=None,
                  output_mode: str = "update", transform=None,
                  name: str | None = None, partitions: int | None = None, merge=None) -> StreamingQuery:
    """Stream → one folder per micro-batch, optionally transformed per batch first.

    ``partitions`` sets the state-store partitions of a stateful stream at its
    first start (default: the cluster's cores).  With ``merge``, a function of the
    rows of several batches, finished batches are merged as the stream runs
    (:func:`merge_levels`), so readers open few folders however long it has run.
    """
    base = batch_table_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        base(transform(batch) if transform else batch, batch_id)
        if merge:
            merge_levels(batch.sparkSession, path, stream.schema, merge, batch_id)

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(logged(write, name or path))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    spark = stream.sparkSession
    with state_partitions(spark, partitions or default_state_partitions(spark)):
        return _trigger(writer, trigger).start()


def write_each_batch(stream: DataFrame, write, checkpoint: str, trigger=None, name: str = "stream",
                     output_mode: str = "append") -> StreamingQuery:
    """Stream → ``write(batch, batch_id)``, which must give the same files when a batch is replayed."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(logged(write, name))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every batch folder's rows, with the batch id as a column (empty when none yet)."""
    from urbanpulse.sources.warehouse import _hadoop
    fs, p = _hadoop(spark, path)
    if not fs.exists(p) or not [s for s in fs.listStatus(p)
                                if s.getPath().getName().startswith("batch=")]:
        from pyspark.sql import types as T
        return spark.createDataFrame([], T.StructType(schema.fields + [
            T.StructField("batch", T.LongType())]))
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch=*") \
        .withColumn("batch", F.col("batch").cast("long"))


def finished_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers of the complete ``<prefix>=<number>`` folders below ``path``, ascending."""
    from urbanpulse.sources.warehouse import _hadoop
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    numbers = [int(n[len(prefix) + 1:]) for n in names
               if n.startswith(f"{prefix}=") and n[len(prefix) + 1:].isdigit()]
    return sorted(n for n in numbers
                  if fs.exists(_hadoop(spark, f"{path}/{prefix}={n}/_SUCCESS")[1]))


#: So many folders of one level are merged into one of the next.
LEVEL_WIDTH = 8


def log_folders(spark: SparkSession, path: str, last: int | None = None) -> list[str]:
    """The fewest folders that hold a batch log up to batch ``last``: its newest snapshot, then merged and single batches."""
    from urbanpulse.sources.warehouse import _hadoop
    fs, p = _hadoop(spark, path)
    names = {s.getPath().getName() for s in fs.listStatus(p)} if fs.exists(p) else set()

    def numbers(prefix: str) -> list[int]:
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())

    def done(name: str) -> bool:
        return name in names and fs.exists(_hadoop(spark, f"{path}/{name}/_SUCCESS")[1])

    batches = [n for n in numbers("batch=") if last is None or n <= last]
    base = next((n for n in reversed(numbers("base=")) if (last is None or n <= last) and done(f"base={n}")), None)
    found = [] if base is None else [f"base={base}"]
    at = 0 if base is None else base + 1
    while batches and at <= batches[-1]:
        span, name = 1, f"batch={at}"
        while at % (span * LEVEL_WIDTH) == 0 and done(f"merged={at}-{at + span * LEVEL_WIDTH - 1}") and at + span * LEVEL_WIDTH - 1 <= batches[-1]:
            span *= LEVEL_WIDTH
            name = f"merged={at}-{at + span - 1}"
        if span > 1 or done(name):
            found.append(name)
        at += span
    return [f"{path}/{name}" for name in found]


def merge_levels(spark: SparkSession, path: str, schema, merge, batch: int) -> None:
    """Merge the last eight batches once there are eight, the last eight such merges into one, and so on.

    Each row is written again once per level, and a replayed batch writes the same
    folders.  The merged folders stay where they are; readers skip them.
    """
    span = LEVEL_WIDTH
    while (batch + 1) % span == 0:
        first = batch + 1 - span
        parts = [f for f in log_folders(spark, path, batch) if "base=" not in f and int(f.rpartition("=")[2].split("-")[0]) >= first]
        if parts:
            merge(spark.read.schema(schema).parquet(*parts)).write.mode("overwrite").parquet(f"{path}/merged={first}-{batch}")
        span *= LEVEL_WIDTH


def read_log(spark: SparkSession, path: str, schema, last: int | None = None) -> DataFrame:
    """The newest snapshot of a batch log and the batches after it, up to batch ``last``."""
    folders = log_folders(spark, path, last)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def fold_log(spark: SparkSession, path: str, schema, fold) -> int | None:
    """Fold a batch log into the snapshot its readers start from; returns the last batch folded.

    A rerun rewrites nothing, and later batches still apply on top.  Older
    folders stay where they are; readers skip them.
    """
    last = max(finished_folders(spark, path, "batch"), default=None)
    if last is not None and last not in finished_folders(spark, path, "base"):
        fold(read_log(spark, path, schema, last)).write.mode("overwrite").parquet(f"{path}/base={last}")
    return last


def await_all(queries, timeout_seconds: float = 600.0) -> None:
    """Wait until every query has consumed its available input; then raise the first failure, if any."""
    failure = None
    for q in queries:
        try:
            finished = q.awaitTermination(timeout_seconds)
        except StreamingQueryException as e:
            failure = failure or e
            continue
        if not finished:
            q.stop()
            raise TimeoutError(f"stream {q.name or q.id} did not finish in {timeout_seconds}s")
        failure = failure or q.exception()
    if failure is not None:
        raise failure

"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, runs.

Every streaming job here follows one pattern:

* a file stream over a table folder (or a single file, read through a
  one-file pattern, since a file stream source needs a folder or a glob);
* Spark's own stateful operators (``dropDuplicates``, aggregations) hold the
  exactly-once state in RocksDB, beside the query's checkpoint;
* ``foreachBatch`` upserts each micro-batch into an :class:`UpsertTable`,
  where a batch that is replayed after a failure changes nothing.

Checkpoints and outputs live under the shared folders of
:mod:`graphloom.state`, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from graphloom.state import folder_names, path_exists, remove_own_folder, try_read_parquet


def stream_path(path: str) -> str:
    """A path a file stream source accepts: folders and patterns as given, a
    single ``.parquet`` file as a pattern matching only itself."""
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the rows of table ``name`` in folder ``root``."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


class UpsertTable:
    """A keyed table kept by a stream, one folder of changed rows a batch.

    ``merge`` gives each other column's aggregate over a key's rows. It must not
    depend on order or repeats (a ``max``, for example), so replayed batches do
    no harm. Every ``fold_every`` batches all rows are folded into one base
    folder, so a reader merges few folders however long the stream runs.
    Folders that a fold replaces are deleted if this run wrote them.
    """

    def __init__(self, path: str, keys: Sequence[str], merge: Mapping[str, Column], fold_every: int = 16):
        self.path, self.keys, self.merge, self.fold_every = path, list(keys), merge, fold_every
        self.written: list[tuple[str, int]] = []

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/batch_id={batch_id}"

    def _complete(self, spark: SparkSession, kind: str, after: int, before: int | None) -> list[int]:
        listed = folder_names(spark, f"{self.path}/{kind}")
        ids = sorted(int(n[len("batch_id=") :]) for n in listed if n.startswith("batch_id="))
        return [
            k
            for k in ids
            if k > after and (before is None or k < before) and path_exists(spark, f"{self._folder(kind, k)}/_SUCCESS")
        ]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The table as of now, or as of the batches before ``before``; None when empty."""
        bases = self._complete(spark, "base", -1, before)
        changes = self._complete(spark, "changes", bases[-1] if bases else -1, before)
        folders = [self._folder("base", k) for k in bases[-1:]] + [self._folder("changes", k) for k in changes]
        return self._merged(spark.read.parquet(*folders)) if folders else None

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[c.alias(name) for name, c in self.merge.items()])

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        self._merged(rows).write.mode("overwrite").parquet(self._folder("changes", batch_id))
        self.written.append(("changes", batch_id))
        base = self._folder("base", batch_id)  # a replayed batch may have been folded before
        if (batch_id + 1) % self.fold_every == 0 and not path_exists(spark, f"{base}/_SUCCESS"):
            self.read(spark, batch_id + 1).write.mode("overwrite").parquet(base)
            for kind, k in self.written:
                remove_own_folder(spark, self._folder(kind, k))
            self.written = [("base", batch_id)]


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(
    stream: DataFrame,
    out: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str = "state",
) -> None:
    """Process everything available now, then stop (restartable from ``out``)."""
    spark = stream.sparkSession
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    spark.conf.set(provider, ROCKSDB)  # state for every id or pair outgrows an executor's heap
    try:
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{out}/_checkpoint/{name}")
            .foreachBatch(on_batch)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.unset(provider) if before is None else spark.conf.set(provider, before)
    query.awaitTermination()


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches of a batch log (with their ``batch_id``), or None if empty."""
    return try_read_parquet(spark, path)

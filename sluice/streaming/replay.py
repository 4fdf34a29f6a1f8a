"""Running stream jobs over a table replayed as a file stream.

A job reads its table with ``readStream`` (the same code reads a folder that
files keep arriving in), applies the lateness rule in a first query, and runs
its stateful logic in a second query over the kept rows. Both keep
checkpoints under the session's checkpoint folder, so a stopped or failed run
resumes where it stopped. Bounded input has no final watermark, so
``flush`` appends a control row on a sentinel key that moves the watermark past
every pending window and timer; the stateful stages ignore that key.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.ordered import with_arrival_max

# Far enough ahead of any event time (in ms) to close every window and timer.
FLUSH_TIME_MS = 7_258_118_400_000  # 2200-01-01T00:00:00Z, within pandas timestamp range


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``: a folder of part files, or one file
    (and any later files of that name pattern)."""
    table = f"{folder.rstrip('/')}/{name}.parquet"
    r = spark.readStream.schema(spark.read.parquet(table).schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return r.parquet(table)
    return r.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk():
    """Queries started in here keep their state in RocksDB; the caller's own setting returns afterwards.

    After a ``foreachBatch`` query, its copy of the session can still be the active one,
    so the setting is made in the application's first session as well.
    """
    confs = [SparkSession.active().conf, SparkSession.builder.getOrCreate().conf]
    before = [conf.get(STATE_STORE) for conf in confs]
    for conf in confs:
        conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        for conf, value in zip(confs, before):
            conf.set(STATE_STORE, value)


def run(query_builder: Callable[[], object]) -> None:
    """Start a query with an ``availableNow`` trigger and wait for it to finish."""
    with state_on_disk():
        q = query_builder()
        q.awaitTermination()
    if q.exception():
        raise q.exception()


def run_until_idle(query_builder: Callable[[], object]) -> None:
    """Run a query on the clock until its input is read and nothing is left in its state, then stop it.

    For processing-time timers: they fire while the query runs, and hold state until then.
    One idle batch may repeat the last of an earlier run, so the second one decides.
    """
    idle = set()
    with state_on_disk():
        q = query_builder()
        try:
            while len(idle) < 2 and not q.awaitTermination(0.5):
                last = q.lastProgress
                if last and not last["numInputRows"] and not any(s["numRowsTotal"] for s in last["stateOperators"]):
                    idle.add(last["batchId"])
        finally:
            q.stop()


def drop_late(stream: DataFrame, order: str, t_ms: Callable[[DataFrame], object], delay_ms: int,
              staging: str, checkpoint: str, late_when=None, width: int = 1 << 16, marker: Column | None = None,
              summary: Callable[[DataFrame], DataFrame] = lambda d: d) -> Callable[[], object]:
    """First stage: keep rows that are not late, exactly per row.

    With ``M`` the greatest event time (ms) among earlier-arriving rows (by
    ``order``, across micro-batches), a row is late when
    ``late_when(t_ms, M - delay_ms)`` holds; by default when
    ``t_ms < M - delay_ms``. ``M`` is carried between micro-batches in a
    one-row-per-batch ledger next to the staged rows, and each batch is
    written to its own folder, so a replayed batch overwrites itself.
    With ``marker``, only rows that it holds for count for ``M``. ``summary``
    is applied to the kept rows of each batch before they are written. They have
    as ``final_ms`` the ``M - delay_ms`` that the next batch starts with.
    Returns a builder for the streaming query.
    """
    def kept(d: DataFrame) -> DataFrame:
        wm = F.col("_m") - F.lit(delay_ms)
        late = (late_when(F.col("_t_ms"), wm) if late_when else F.col("_t_ms") < wm)
        return summary(d.filter(F.col("_m").isNull() | ~late).withColumn("final_ms", F.col("_top") - F.lit(delay_ms))
                       .drop("_m", "_mark", "_top"))

    timed = stream.withColumn("_t_ms", t_ms(stream)).filter(F.col("_t_ms").isNotNull())
    if marker is None:
        return _against_latest(timed, order, "_t_ms", kept, staging, checkpoint, width)
    timed = timed.withColumn("_mark", F.when(marker, F.col("_t_ms")))
    return _against_latest(timed, order, "_mark", kept, staging, checkpoint, width)


def order_breaks(stream: DataFrame, order: str, t: str, out: str, checkpoint: str,
                 width: int = 1 << 16) -> Callable[[], object]:
    """Write the rows whose ``t`` lies before the greatest ``t`` of all rows that
    arrived earlier (by ``order``), with that value as ``latest``.

    A later run with the same folders goes on from where this one stopped.
    """
    def broken(d: DataFrame) -> DataFrame:
        return d.filter(F.col(t) < F.col("_m")).withColumnRenamed("_m", "latest").drop("_top")

    return _against_latest(stream.filter(F.col(t).isNotNull()), order, t, broken, out, checkpoint, width)


def _against_latest(stream: DataFrame, order: str, t: str, select: Callable[[DataFrame], DataFrame],
                    out: str, checkpoint: str, width: int) -> Callable[[], object]:
    """Write what ``select`` makes of each micro-batch, whose rows have as ``_m`` the greatest
    ``t`` of all rows before them and as ``_top`` that of all rows up to the end of the batch;
    a ledger carries it between batches and runs."""
    ledger = f"{out}_ledger"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            prev = (spark.read.parquet(ledger).filter(F.col("batch") < batch_id)
                    .agg(F.max("m")).first()[0])
        except Exception as e:  # no ledger before the first batch
            if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
                raise
            prev = None
        base = batch.persist()
        top = base.agg(F.max(t)).first()[0]
        d = with_arrival_max(base, order, t, width, name="_m")
        best = max([v for v in (prev, top) if v is not None], default=None)
        d = d.withColumn("_m", F.greatest("_m", F.lit(prev).cast("bigint"))).withColumn("_top", F.lit(best).cast("bigint"))
        select(d).write.mode("overwrite").parquet(f"{out}/b{batch_id}")
        spark.createDataFrame([(batch_id, best)], "batch long, m long").write.mode("overwrite") \
            .parquet(f"{ledger}/b={batch_id}")
        base.unpersist()

    return lambda: (stream.writeStream.foreachBatch(each_batch)
                    .option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True).start())


def staged_stream(spark: SparkSession, staging: str, schema) -> DataFrame:
    """The kept rows as a stream (new batch folders are picked up as they appear)."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(staging)


def flush(spark: SparkSession, staging: str, schema, key: str, sentinel, t_col: str,
          t_value, tag: str) -> None:
    """Append one control row on the sentinel key with a far-future time."""
    vals = {f.name: None for f in schema.fields}
    vals[key] = sentinel
    vals[t_col] = t_value
    vals["_t_ms"] = FLUSH_TIME_MS
    row = tuple(vals[f.name] for f in schema.fields)
    spark.createDataFrame([row], schema).write.mode("overwrite").parquet(f"{staging}/flush-{tag}")

"""What is known of each key from rows in the order of their arrival, whatever the size of the micro-batches."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

from sluice.streaming.replay import run


def first_of_each_value(stream: DataFrame, key: str, value: str, seq: str, known: str, out: str,
                        checkpoint: str) -> DataFrame:
    """The first row of each value of a key, with the number of values known before it as ``known``.

    Each micro-batch is compared as a whole with the rows found earlier, which are
    kept in ``out`` in a folder per batch, so a repeated batch overwrites itself. A later run
    with the same folders goes on from where this one stopped.
    """
    columns = stream.columns
    schema = StructType([*stream.schema.fields, StructField(known, LongType())])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(key, value).agg(F.min_by(F.struct(*columns), seq).alias("_first")).select("_first.*")
        before = F.lit(0)
        if batch_id:
            earlier = (batch.sparkSession.read.schema(StructType([*schema.fields, StructField("batch", LongType())]))
                       .parquet(out).filter(F.col("batch") < batch_id))
            seen = earlier.select(F.col(key).alias("_key"), F.col(value).alias("_value"))
            new = new.join(seen, F.col(key).eqNullSafe(F.col("_key")) & (F.col(value) == F.col("_value")), "left_anti")
            counts = seen.groupBy("_key").agg(F.count("*").alias("_before"))
            new = new.join(counts, F.col(key).eqNullSafe(F.col("_key")), "left")
            before = F.coalesce("_before", F.lit(0))
        place = F.row_number().over(Window.partitionBy(key).orderBy(seq))
        new.select(*columns, (before + place - 1).cast("long").alias(known)).write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}")

    run(lambda: stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start())
    return stream.sparkSession.read.schema(schema).parquet(out).select(*columns, known)


class FullBatches(StatefulProcessor):
    """Rows of a log partition in batches of ``size``; what does not fill a batch waits in the state.

    ``seq`` numbers all records of the partition from 0 without gaps. They may arrive in
    any order and repeatedly: a record waits until all before it are there. Those
    whose first column of ``columns`` is null or empty are passed over.
    """

    def __init__(self, key: str, seq: str, columns: list[str], size: int):
        self.key, self.seq, self.columns, self.size = key, seq, columns, size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.waiting = handle.getListState("waiting", "seq long, value string, version long")
        self.taken = handle.getValueState("taken", "n long, next long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        names = [self.seq, *self.columns]
        n, following = self.taken.get() if self.taken.exists() else (0, 0)
        fresh = pd.concat([pdf[names] for pdf in rows])
        fresh = fresh[fresh[self.seq] >= following]
        if fresh.empty:
            return
        if self.waiting.exists():
            fresh = pd.concat([pd.DataFrame(list(self.waiting.get()), columns=names), fresh])
        fresh = fresh.drop_duplicates(self.seq).sort_values(self.seq)
        ahead = fresh[self.seq] >= following
        gap = ahead & (fresh[self.seq] != following + ahead.cumsum() - 1)
        ready, later = fresh[~gap], fresh[gap]
        following += int((ahead & ~gap).sum())
        ready = ready[ready[self.columns[0]].fillna("") != ""]
        full = len(ready) // self.size * self.size
        rest = [(int(s), v, int(t)) for s, v, t in pd.concat([ready[full:], later]).itertuples(index=False, name=None)]
        self.waiting.put(rest) if rest else self.waiting.clear()
        self.taken.update((n + full, following))
        if full:
            out = ready[:full].assign(**{self.key: key[0], "batch_no": [(n + i) // self.size for i in range(full)]})
            yield out[[self.key, "batch_no", *names]]

    def close(self) -> None:
        pass

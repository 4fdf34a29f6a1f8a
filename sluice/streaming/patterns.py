"""Streaming pattern state."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType


class RepeatTail(StatefulProcessor):
    """Matches of ``times`` hits per key with no time bound, in any arrival order.

    A hit starts a match exactly when at least ``times - 1`` hits of its key
    follow it in ``order``, i.e. when it is not among the key's last
    ``times - 1`` hits. Those last hits are the whole state: each new hit
    joins them and, once there are more than ``times - 1``, the oldest leaves
    and is emitted. A hit never stops matching, so nothing is retracted, and
    rows may arrive in any order.
    """

    def __init__(self, times: int, schema: StructType, order: Sequence[str],
                 out_cols: Sequence[str], msg: str):
        self.keep = times - 1
        self.schema = schema
        self.names = schema.fieldNames()
        self.order_idx = [self.names.index(c) for c in order]
        self.out_idx = [self.names.index(c) for c in out_cols]
        self.out_cols = list(out_cols)
        self.msg = msg

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.tail = handle.getListState("tail", self.schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        tail = [tuple(t) for t in self.tail.get()] if self.tail.exists() else []
        out = []
        for pdf in rows:
            for r in pdf[self.names].itertuples(index=False, name=None):
                tail.append(r)
                if len(tail) > self.keep:
                    tail.sort(key=lambda x: tuple(x[i] for i in self.order_idx))
                    oldest = tail.pop(0)
                    out.append(tuple(oldest[i] for i in self.out_idx) + (self.msg,))
        self.tail.put(tail)
        if out:
            yield pd.DataFrame(out, columns=self.out_cols + ["warning_msg"])

    def close(self) -> None:
        pass

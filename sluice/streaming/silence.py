"""Keys that have fallen silent by the clock."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


class Silence(StatefulProcessor):
    """Reports a key once nothing has arrived for it for ``after_ms`` of clock time, then forgets it.

    Gives the key, the other ``columns`` of its row with the greatest ``seq``, and the
    time of the report. The state is that row and one timer.
    """

    def __init__(self, key: str, seq: str, columns: dict[str, str], after_ms: int):
        self.key, self.seq, self.columns, self.after_ms = key, seq, columns, after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", ", ".join(f"{c} {t}" for c, t in {**self.columns, "due": "long"}.items()))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        names, before = list(self.columns), self.last.get()
        newest = before[:-1] if before else None
        for pdf in rows:
            # Through objects, so that a missing number stays null.
            row = pdf.loc[pdf[self.seq].idxmax(), names].astype(object)
            row = tuple(None if pd.isna(v) else int(v) if self.columns[c] == "long" else v for c, v in row.items())
            if newest is None or row[names.index(self.seq)] > newest[names.index(self.seq)]:
                newest = row
        if before:
            self.handle.deleteTimer(before[-1])
        due = timerValues.getCurrentProcessingTimeInMs() + self.after_ms
        self.handle.registerTimer(due)
        self.last.update((*newest, due))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        row = self.last.get()
        self.last.clear()
        now = pd.Timestamp(timerValues.getCurrentProcessingTimeInMs(), unit="ms")
        yield pd.DataFrame([(*key, *row[:-1], now)], columns=[self.key, *self.columns, "reported_at"])

    def close(self) -> None:
        pass

"""Keyed event-time processing on ``transformWithStateInPandas``.

``OrderedReplay`` hands a key's rows to an ``EventHandler`` in ``(t, seq)`` order,
interleaved with the handler's own timers: a timer with deadline ``d`` fires
after the key's rows with ``t <= d`` and before any later row.

The lateness stage in front (``replay.drop_late``) keeps a row only if it is at
most ``delay`` behind every earlier-arriving row. It gives each row, as
``final_ms``, the time that no later row can lie before. Rows up to there are handled
at once; the others wait in map state, one entry per slice of time, and a call
reads only the slices that have fallen due. So neither a call nor the state grows
with a key's history. Spark's own timers wake up keys that get no more rows; its
watermark must trail the greatest time seen by more than ``delay``.

A key's remaining state is one JSON document: the handler's state and the slices
that hold rows.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType


class EventHandler:
    """Per-key logic fed rows in ``(t, seq)`` order and its own timers.

    ``state`` is a JSON-serialisable dict owned by the handler; ``emit``
    takes an output row as a tuple in the output column order.
    """

    def start(self) -> dict:
        return {}

    def on_row(self, key, state: dict, row: dict, emit: Callable[[tuple], None]) -> None:
        raise NotImplementedError

    def timers(self, state: dict) -> Sequence[int]:
        """Pending deadlines, in the units of ``t``."""
        return ()

    def on_timer(self, key, state: dict, deadline: int, emit: Callable[[tuple], None]) -> None:
        pass


class OrderedReplay(StatefulProcessor):
    """Runs an ``EventHandler`` per key in event-time order (see module doc).

    Columns of the rows are numbers, texts and booleans. With ``idle_ms``, a key
    whose last row lies that far behind the watermark is forgotten, once it has no
    timer left; its next row is then its first.
    """

    def __init__(self, handler: EventHandler, row_schema: StructType, t: str, seq: str, unit_ms: int,
                 output_columns: Sequence[str], sentinel=None, idle_ms: int | None = None,
                 slice_ms: int = 3_600_000, held_rows: int = 100_000):
        self.handler, self.names = handler, row_schema.fieldNames()
        self.at, self.seq_at = self.names.index(t), self.names.index(seq)
        self.unit_ms, self.slice_ms, self.idle_ms, self.held_rows = unit_ms, slice_ms, idle_ms, held_rows
        self.output_columns, self.sentinel = list(output_columns), sentinel

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "slice long, part long", "rows string")
        self.state = handle.getValueState("state", "doc string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if self.sentinel is not None and key[0] == self.sentinel:
            for _ in rows:
                pass
            return
        doc, final, fresh, held = self._load(), timerValues.getCurrentWatermarkInMs(), defaultdict(list), 0
        for pdf in rows:
            final = max(final, int(pdf["final_ms"].max()))
            for row in pdf[self.names].itertuples(index=False, name=None):
                fresh[row[self.at] * self.unit_ms // self.slice_ms].append(row)
            held += len(pdf)
            if held > self.held_rows:
                self._store(doc, fresh)
                held = 0
        yield from self._advance(key, doc, fresh, final)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        doc = self._load()
        doc["wake"] = None
        yield from self._advance(key, doc, defaultdict(list), timerValues.getCurrentWatermarkInMs())

    def _load(self) -> dict:
        found = self.state.get()
        return json.loads(found[0]) if found else {"state": self.handler.start(), "parts": {}, "wake": None, "last": None}

    def _store(self, doc: dict, fresh: dict[int, list]) -> None:
        """Move rows to the state, as one more part of each slice."""
        for number, rows in fresh.items():
            part = doc["parts"].get(str(number), 0)
            self.waiting.updateValue((number, part), (json.dumps(rows),))
            doc["parts"][str(number)] = part + 1
        fresh.clear()

    def _take(self, doc: dict, number: int) -> list:
        """The rows of a slice, which leave the state."""
        rows = []
        for part in range(doc["parts"].pop(str(number), 0)):
            rows += json.loads(self.waiting.getValue((number, part))[0])
            self.waiting.removeKey((number, part))
        return rows

    def _advance(self, key, doc: dict, fresh: dict[int, list], final: int) -> Iterator[pd.DataFrame]:
        """Handle everything up to ``final`` slice by slice, and keep the rest."""
        k, state, out = key[0] if len(key) == 1 else key, doc["state"], []
        for number in sorted({*fresh, *map(int, doc["parts"])}):
            if number * self.slice_ms > final:
                break
            rows = sorted(fresh.pop(number, []) + self._take(doc, number), key=lambda r: (r[self.at], r[self.seq_at]))
            due = bisect_right(rows, final, key=lambda r: r[self.at] * self.unit_ms)
            for row in rows[:due]:
                self._fire(k, state, lambda d: d < row[self.at], out)
                self.handler.on_row(k, state, dict(zip(self.names, row)), out.append)
                doc["last"] = row[self.at]
            if due < len(rows):
                fresh[number] = rows[due:]
            if out:
                yield pd.DataFrame(out, columns=self.output_columns)
                out = []
        self._fire(k, state, lambda d: d * self.unit_ms < final, out)
        if out:
            yield pd.DataFrame(out, columns=self.output_columns)
        first = min((r[self.at] * self.unit_ms for rows in fresh.values() for r in rows), default=None)
        self._store(doc, fresh)
        self._save(doc, first, final)

    def _save(self, doc: dict, first: int | None, final: int) -> None:
        """Write the state, and have Spark call again when a row, a timer or the idle time falls due."""
        wakes = [d * self.unit_ms + 1 for d in self.handler.timers(doc["state"])]
        wakes += [first] if first is not None else [int(n) * self.slice_ms for n in doc["parts"]]
        if self.idle_ms is not None and doc["last"] is not None:
            forget = doc["last"] * self.unit_ms + self.idle_ms
            if not wakes and forget < final:
                self.state.clear()
                return
            wakes.append(forget + 1)
        wake = min(wakes, default=None)
        if wake != doc["wake"]:
            if doc["wake"] is not None:
                self.handle.deleteTimer(doc["wake"])
            if wake is not None:
                self.handle.registerTimer(wake)
            doc["wake"] = wake
        self.state.update((json.dumps(doc),))

    def _fire(self, k, state: dict, due: Callable[[int], bool], out: list) -> None:
        while pending := [d for d in self.handler.timers(state) if due(d)]:
            self.handler.on_timer(k, state, min(pending), out.append)

    def close(self) -> None:
        pass


class CounterChangelog(StatefulProcessor):
    """Running count per key as a retract changelog: each occurrence emits
    ``(false, key, k - 1)`` when k > 1, then ``(true, key, k)``.

    Rows are counted as they stream through the iterator; only the count is
    kept, so a hot key costs time, not memory.
    """

    def __init__(self, key_name: str, count_name: str = "count", piece: int = 65536):
        self.key_name, self.count_name, self.piece = key_name, count_name, piece

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n = self.count.get()[0] if self.count.exists() else 0
        for pdf in rows:
            m = len(pdf)
            if not m:
                continue
            ks = pd.RangeIndex(n + 1, n + m + 1).to_series().reset_index(drop=True)
            adds = pd.DataFrame({"is_add": True, self.key_name: key[0], self.count_name: ks})
            rets = pd.DataFrame({"is_add": False, self.key_name: key[0], self.count_name: ks[ks > 1] - 1})
            n += m
            yield pd.concat([rets, adds], ignore_index=True)
        self.count.update((n,))

    def close(self) -> None:
        pass

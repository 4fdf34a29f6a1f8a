"""The keyed replay against plain event loops: any portions, any arrival order within the delay. All events are made up for the tests."""

import random
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

import event_loops as loops
from compare import diff
from sluice.streaming.handlers import FailureBurst, SustainedRise, ValueJump
from sluice.streaming.keyed import OrderedReplay

ROWS = (StructType().add("k", StringType()).add("t", LongType()).add("s", LongType()).add("v", DoubleType())
        .add("fail", BooleanType()))
DELAY = 50


class States(dict):
    """The state of one key, held in dictionaries; counts how many entries are read."""

    def __init__(self):
        super().__init__()
        self.value, self.timers, self.reads = None, set(), 0
        self.registerTimer, self.deleteTimer = self.timers.add, self.timers.remove

    def getMapState(self, name, key, value):
        def read(k):
            self.reads += 1
            return self[k]
        return SimpleNamespace(updateValue=self.__setitem__, getValue=read, removeKey=self.pop)

    def getValueState(self, name, value):
        put = lambda v: setattr(self, "value", v)
        return SimpleNamespace(get=lambda: self.value, update=put, clear=lambda: put(None))


def replay(handler, events, cuts, **options):
    """What the handler emits when events arrive in portions that end at ``cuts``; and the states."""
    states, out = States(), []
    runner = OrderedReplay(handler, ROWS, "t", "s", 1, ["a", "b", "c", "d", "e"][:options.pop("width")], slice_ms=20, **options)
    runner.init(states)
    top = 0
    for a, b in zip([0, *cuts], [*cuts, len(events)]):
        clock = SimpleNamespace(getCurrentWatermarkInMs=lambda w=top - DELAY - 1: max(w, 0))
        top = max([top, *(e["t"] for e in events[a:b])])
        frame = pd.DataFrame(events[a:b], columns=ROWS.fieldNames()).assign(final_ms=top - DELAY)
        if len(frame):
            out += list(runner.handleInputRows(("k",), iter([frame[:3], frame[3:]] if len(frame) > 3 else [frame]), clock))
    while states.timers:
        due = min(states.timers)
        states.timers.remove(due)
        out += list(runner.handleExpiredTimer(("k",), SimpleNamespace(getCurrentWatermarkInMs=lambda: 10**9), None))
    return [tuple(r) for frame in out for r in frame.itertuples(index=False)], states


def events(r, n):
    """Arrivals at most DELAY behind the latest, with ties."""
    top, found = 1000, []
    for s in range(n):
        t = r.randint(max(top - DELAY, 0), top + 8)
        top = max(top, t)
        found.append({"k": "k", "t": t, "s": s, "v": float(r.randint(0, 5)), "fail": r.random() < 0.6})
    return found


@pytest.mark.parametrize("held_rows", [2, 1000])
def test_portions_and_arrival_order_do_not_change_what_is_emitted(held_rows):
    r = random.Random(11)
    for _ in range(150):
        rows = events(r, r.randint(1, 80))
        cuts = sorted(r.sample(range(len(rows)), k=min(len(rows), r.randint(0, 6))))
        jumps, _ = replay(ValueJump("t", "s", "v", 1.5), rows, cuts, width=4, held_rows=held_rows)
        assert {j[:2] for j in jumps} == loops.value_jumps(rows, 1.5) and len(jumps) == len(set(jumps))
        rises, _ = replay(SustainedRise("t", "s", "v", 4), rows, cuts, width=5, held_rows=held_rows)
        assert {x[:3] for x in rises} == loops.sustained_rises(rows, 4)
        bursts, states = replay(FailureBurst("t", lambda x: x["fail"], ["s"], 6, 2), rows, cuts, width=3, held_rows=held_rows)
        assert set(bursts) == loops.failure_bursts(rows, 6, 2)
        assert not states, "no row stays in the state once it is handled"


def test_a_call_reads_only_the_rows_that_fell_due():
    rows = [{"k": "k", "t": t, "s": t, "v": 0.0, "fail": False} for t in range(1000, 5000)]
    _, states = replay(ValueJump("t", "s", "v", 1), rows, range(100, 4000, 100), width=4)
    # Each portion leaves the last 50 time units, three or four slices, to the next.
    assert states.reads <= 4 * 41


def test_an_idle_key_is_forgotten():
    rows = [{"k": "k", "t": t, "s": s, "v": v, "fail": False} for s, (t, v) in enumerate([(1000, 0.0), (1010, 9.0), (3000, 0.0), (9000, 5.0)])]
    kept, _ = replay(ValueJump("t", "s", "v", 1), rows, [2, 3], width=4)
    assert [j[1] for j in kept] == [1, 2, 3]
    states, seen = States(), []
    runner = OrderedReplay(ValueJump("t", "s", "v", 1), ROWS, "t", "s", 1, list("abcd"), idle_ms=500)
    runner.init(states)
    for row in rows:
        for due in [d for d in states.timers if d <= row["t"] - DELAY]:
            states.timers.discard(due)
            seen += list(runner.handleExpiredTimer(("k",), SimpleNamespace(getCurrentWatermarkInMs=lambda: row["t"] - DELAY), None))
            assert states.value is None and not states
        frame = pd.DataFrame([row]).assign(final_ms=row["t"])
        seen += list(runner.handleInputRows(("k",), iter([frame]), SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)))
    assert [r.b for f in seen for r in f.itertuples()] == [1]

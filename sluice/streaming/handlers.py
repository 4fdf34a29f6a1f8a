"""Event handlers for the streaming forms of the detectors.

Each matches its batch operator in ``sluice.operators.detectors`` and
``sluice.operators.patterns`` row for row once all input has been replayed.
"""

from __future__ import annotations

from sluice.streaming.keyed import EventHandler


class ValueJump(EventHandler):
    """Emit ``(key, seq, value, diff)`` when the value moves more than ``threshold``."""

    def __init__(self, t: str, seq: str, col: str, threshold: float):
        self.t, self.seq, self.col, self.threshold = t, seq, col, threshold

    def on_row(self, key, st, row, emit):
        v = row[self.col]
        if "prev" in st:
            diff = abs(v - st["prev"])
            if diff > self.threshold:
                emit((key, row[self.seq], v, diff))
        st["prev"] = v


class SustainedRise(EventHandler):
    """A rise arms ``t + horizon`` unless armed, a fall disarms, a firing emits
    ``(key, armed_seq, deadline, previous_value, value)``, the values being those
    that armed it."""

    def __init__(self, t: str, seq: str, col: str, horizon: int):
        self.t, self.seq, self.col, self.horizon = t, seq, col, horizon

    def on_row(self, key, st, row, emit):
        v = row[self.col]
        if "prev" in st:
            if v > st["prev"] and "deadline" not in st:
                st["deadline"], st["armed"] = row[self.t] + self.horizon, [row[self.seq], st["prev"], v]
            elif v < st["prev"]:
                st.pop("deadline", None)
                st.pop("armed", None)
        st["prev"] = v

    def timers(self, st):
        return [st["deadline"]] if "deadline" in st else []

    def on_timer(self, key, st, deadline, emit):
        seq, before, value = st.pop("armed")
        emit((key, seq, st.pop("deadline"), before, value))


class FailureBurst(EventHandler):
    """Buffer failures; every event sets a timer at ``t + horizon``; a firing
    empties the buffer and emits its first failure if it held ``min_count``."""

    def __init__(self, t: str, is_fail, cols, horizon: int, min_count: int):
        self.t, self.is_fail, self.cols = t, is_fail, list(cols)
        self.horizon, self.min_count = horizon, min_count

    def on_row(self, key, st, row, emit):
        if self.is_fail(row):
            st.setdefault("buffer", []).append([row[c] for c in self.cols])
        ts = set(st.get("timers", []))
        ts.add(row[self.t] + self.horizon)
        st["timers"] = sorted(ts)

    def timers(self, st):
        return st.get("timers", [])

    def on_timer(self, key, st, deadline, emit):
        st["timers"] = [d for d in st.get("timers", []) if d != deadline]
        buf = st.pop("buffer", [])
        if len(buf) >= self.min_count:
            emit((key, *buf[0], deadline))


class ConsecutivePair(EventHandler):
    """Keep the last event; emit when it and the current one both satisfy the
    step predicate and are less than ``within`` apart."""

    def __init__(self, t: str, seq: str, step, within: int, msg: str):
        self.t, self.seq, self.step, self.within, self.msg = t, seq, step, within, msg

    def on_row(self, key, st, row, emit):
        ok = bool(self.step(row))
        last = st.get("last")
        if last and last[2] and ok and row[self.t] - last[1] < self.within:
            emit((key, last[0], row[self.seq], last[1], row[self.t], self.msg))
        st["last"] = [row[self.seq], row[self.t], ok]


class FailStreakThenSuccess(EventHandler):
    """Emit when a success follows ``min_fails`` or more failures of a key that
    are each less than ``expiry`` after the previous one; a timer at the
    last failure plus ``expiry`` forgets the streak.

    Output: ``(key, success_seq, success_time, fails, first_fail_time)``.
    """

    def __init__(self, t: str, seq: str, is_fail, is_success, min_fails: int, expiry: int):
        self.t, self.seq = t, seq
        self.is_fail, self.is_success = is_fail, is_success
        self.min_fails, self.expiry = min_fails, expiry

    def on_row(self, key, st, row, emit):
        if self.is_fail(row):
            st.setdefault("fails", []).append(row[self.t])
            st["expires"] = row[self.t] + self.expiry
        elif self.is_success(row):
            fails = st.pop("fails", [])
            st.pop("expires", None)
            if len(fails) >= self.min_fails:
                emit((key, row[self.seq], row[self.t], len(fails), fails[0]))

    def timers(self, st):
        return [st["expires"]] if "expires" in st else []

    def on_timer(self, key, st, deadline, emit):
        st.pop("fails", None)
        st.pop("expires", None)

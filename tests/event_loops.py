"""Plain Python event loops that state the detectors' semantics directly."""

from __future__ import annotations

from collections import defaultdict


def by_key(rows, key, t, seq):
    groups = defaultdict(list)
    for r in rows:
        groups[r[key]].append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[t], r[seq]))
    return groups


def value_jumps(rows, threshold):
    out = set()
    for k, ev in by_key(rows, "k", "t", "s").items():
        for a, b in zip(ev, ev[1:]):
            if abs(b["v"] - a["v"]) > threshold:
                out.add((k, b["s"]))
    return out


def sustained_rises(rows, horizon):
    out = set()
    for k, ev in by_key(rows, "k", "t", "s").items():
        armed, prev = None, None
        for r in ev:
            if armed and r["t"] > armed[1]:
                out.add((k, armed[0], armed[1]))
                armed = None
            if prev is not None:
                if r["v"] > prev and armed is None:
                    armed = (r["s"], r["t"] + horizon)
                elif r["v"] < prev:
                    armed = None
            prev = r["v"]
        if armed:
            out.add((k, armed[0], armed[1]))
    return out


def failure_bursts(rows, horizon, min_count):
    out = set()
    for k, ev in by_key(rows, "k", "t", "s").items():
        buf, timers = [], set()

        def fire(limit):
            nonlocal buf
            for d in sorted(x for x in timers if limit is None or x < limit):
                timers.discard(d)
                if len(buf) >= min_count:
                    out.add((k, buf[0]["s"], d))
                buf = []

        for r in ev:
            fire(r["t"])
            if r["fail"]:
                buf.append(r)
            timers.add(r["t"] + horizon)
        fire(None)
    return out


def consecutive_pairs(rows, within):
    out = set()
    for k, ev in by_key(rows, "k", "t", "s").items():
        for a, b in zip(ev, ev[1:]):
            if a["fail"] and b["fail"] and b["t"] - a["t"] < within:
                out.add((k, a["s"], b["s"]))
    return out


def repeat_starts(rows, times):
    out = set()
    for k, ev in by_key(rows, "k", "t", "s").items():
        hits = [r for r in ev if r["fail"]]
        for i, h in enumerate(hits):
            if len(hits) - i - 1 >= times - 1:
                out.add((k, h["s"]))
    return out


def sessions(rows, gap):
    out = set()
    for k, ev in by_key(rows, "k", "t", "s").items():
        start = last = None
        n = 0
        for r in ev:
            if last is None or r["t"] - last > gap:
                if start is not None:
                    out.add((k, start, last, n))
                start, n = r["t"], 0
            last, n = r["t"], n + 1
        if start is not None:
            out.add((k, start, last, n))
    return out


def late_by_window(rows, size, delay):
    out, m = set(), None
    for r in sorted(rows, key=lambda r: r["s"]):
        end = (r["t"] // size + 1) * size
        if m is not None and m - delay >= end - 1:
            out.add(r["s"])
        m = r["t"] if m is None else max(m, r["t"])
    return out

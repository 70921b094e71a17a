"""Plain-Python statements of what the queries return, for comparison in tests.

Each function reads the Parquet tables with pyarrow and computes the result
row by row from the definitions, with no Spark and no shared code.
"""

from __future__ import annotations

import collections
import decimal
import re

import pyarrow.parquet as pq

EPOCH_US = 1_000_000
WS = re.compile(r"[ \t\n\x0b\f\r]+")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def micros(ts) -> int:
    import datetime as dt
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return int(round((ts - dt.datetime(1970, 1, 1)).total_seconds() * EPOCH_US))


def java_split(s: str | None, pattern) -> list[str] | None:
    """``String.split``: split fully, then drop trailing empty strings; "" gives [""]."""
    if s is None:
        return None
    if s == "":
        return [""]
    toks = re.split(pattern, s)
    while toks and toks[-1] == "":
        toks.pop()
    return toks


def space_tokens(s):
    return java_split(s, " ") or []


def ws_tokens(s):
    return java_split(s, WS) or []


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def records(folder: str, topic: str | None = None) -> list[dict]:
    seen = {}
    for r in load(folder, "message_log"):
        if topic is not None and r["topic"] != topic:
            continue
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def bucket(us: int, length_us: int) -> int:
    return us - us % length_us


def word_count_per_batch(folder):
    c = collections.Counter()
    for r in records(folder, "words"):
        b = bucket(micros(r["timestamp"]), 4 * EPOCH_US)
        for t in space_tokens(text(r["value"])):
            c[(b, t)] += 1
    return [(b, w, n) for (b, w), n in c.items()]


def top_words(counts, k=10):
    by = collections.defaultdict(list)
    for *g, w, n in counts:
        by[tuple(g)].append((w, n))
    out = []
    for g, ws in by.items():
        ws.sort(key=lambda x: (-x[1], x[0]))
        for i, (w, n) in enumerate(ws[:k]):
            out.append((*g, i + 1, w, n))
    return out


def positions(folder, group, topic, expired, missing):
    offs = {(o["topic"], o["partition"]): o["next_offset"] for o in load(folder, "consumer_offsets")
            if o["group_id"] == group and o["topic"] == topic}
    marks = {(m["topic"], m["partition"]): m["earliest_offset"] for m in load(folder, "retention_marks")}

    def start(tp):
        if tp not in offs:
            return "all" if missing == "earliest" else None
        s, e = offs[tp], marks.get(tp)
        if e is not None and s < e:
            if expired == "clamp":
                return e
            if expired == "skip":
                return None
            raise ValueError("expired")
        return s
    return start


def read(folder, group, topic, expired, missing):
    start = positions(folder, group, topic, expired, missing)
    out = []
    for r in records(folder, topic):
        s = start((r["topic"], r["partition"]))
        if s == "all" or (s is not None and r["offset"] >= s):
            out.append(r)
    return out


def word_count_consumer_group(folder):
    c = collections.Counter()
    for r in read(folder, "wc-receiver", "words", "skip", "skip"):
        b = bucket(micros(r["timestamp"]), 4 * EPOCH_US)
        for t in space_tokens(text(r["value"])):
            c[(b, t)] += 1
    return [(b, w, n) for (b, w), n in c.items()]


def word_count_batch(folder):
    c = collections.Counter()
    for r in records(folder, "words"):
        c.update(space_tokens(text(r["value"])))
    return list(c.items())


def tokenize_space(folder):
    return [(r["partition"], r["offset"], i, t) for r in records(folder, "words")
            for i, t in enumerate(space_tokens(text(r["value"])))]


def lines(folder):
    return load(folder, "socket_lines")


def tokenize_whitespace(folder):
    return [(r["seq"], i, t) for r in lines(folder) for i, t in enumerate(ws_tokens(r["value"]))]


def word_count_running(folder):
    c = collections.Counter()
    for r in lines(folder):
        c.update(ws_tokens(r["value"]))
    return list(c.items())


def windows_of(us):
    """Windows [e - 6 s, e) with e a multiple of 4 s that hold ``us``."""
    out = []
    e = (us // (4 * EPOCH_US) + 1) * 4 * EPOCH_US
    while e - 6 * EPOCH_US <= us:
        out.append((e - 6 * EPOCH_US, e))
        e += 4 * EPOCH_US
    return out


def word_count_windowed(folder):
    c = collections.Counter()
    for r in lines(folder):
        for w in windows_of(micros(r["received_at"])):
            for t in ws_tokens(r["value"]):
                c[(w, t)] += 1
    return [(w[0], w[1], t, n) for (w, t), n in c.items()]


def distinct_per_window(folder):
    s = collections.defaultdict(set)
    for r in lines(folder):
        for w in windows_of(micros(r["received_at"])):
            s[w].update(ws_tokens(r["value"]))
    return {w[0]: len(v) for w, v in s.items() if v}


def running_snapshots(folder):
    per = collections.defaultdict(collections.Counter)
    for r in lines(folder):
        per[bucket(micros(r["received_at"]), 2 * EPOCH_US)].update(ws_tokens(r["value"]))
    total = collections.Counter()
    out = []
    for b in sorted(per):
        total.update(per[b])
        out.extend((b, w, n) for w, n in total.items())
    return out


def comma_fields(s):
    return java_split(s, ",")


def parse(s):
    if s is None or "," not in s:
        return None
    f = comma_fields(s)
    return (f[0], f[1]) if len(f) >= 2 else None


def extract_fields(folder):
    out = []
    for r in records(folder, "orders"):
        p = parse(text(r["value"]))
        if p:
            out.append((r["partition"], r["offset"], *p))
    return out


def quarantine(folder):
    out = []
    for r in records(folder, "orders"):
        v = r["value"]
        s = text(v)
        if s is None:
            reason = "null"
        elif "," not in s:
            reason = "no_comma"
        elif len(comma_fields(s)) < 2:
            reason = "missing_field"
        else:
            continue
        valid = True
        if v is not None:
            try:
                bytes(v).decode("utf-8")
            except UnicodeDecodeError:
                valid = False
        out.append((r["partition"], r["offset"], reason, v is not None and not valid, v))
    return out


def order_winners(folder):
    best = {}
    for r in read(folder, "order-upsert", "orders", "clamp", "earliest"):
        p = parse(text(r["value"]))
        if not p:
            continue
        name, oid = p
        k = (oid, r["partition"])
        if k not in best or r["offset"] > best[k][0]:
            best[k] = (r["offset"], micros(r["timestamp"]), name)
    win = {}
    for (oid, part), (_, ts, name) in best.items():
        if oid not in win or (ts, part) > win[oid][0]:
            win[oid] = ((ts, part), name)
    return {oid: name for oid, (_, name) in win.items()}


def ingest_idempotent(folder):
    reg = {r["orderid"]: r["name"] for r in load(folder, "order_registry")}
    reg.update(order_winners(folder))
    return list(reg.items())


def change_summary(folder):
    reg = {r["orderid"]: r["name"] for r in load(folder, "order_registry")}
    win = order_winners(folder)
    c = collections.Counter()
    for oid, name in win.items():
        c["inserted" if oid not in reg else ("unchanged" if reg[oid] == name else "renamed")] += 1
    c["untouched"] += sum(1 for oid in reg if oid not in win)
    return [(k, n) for k, n in c.items() if n]


def ingest_transactional(folder):
    out = []
    for r in read(folder, "ledger-tx", "ledger", "fail", "earliest"):
        p = parse(text(r["value"])) if r["value"] is not None else None
        if p is None:
            f = comma_fields(text(r["value"])) if r["value"] is not None else None
            if f is None or len(f) < 2:
                raise ValueError("malformed")
            p = (f[0], f[1])
        out.append((r["topic"], r["partition"], r["offset"], *p))
    return out


def java_double(x: float) -> str:
    """``Double.toString``: plain in [1e-3, 1e7), else shortest scientific ``d.dddE±n``."""
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        s = repr(float(x))
        return s if "e" not in s else format(decimal.Decimal(s), "f")
    sign, digits, exp = decimal.Decimal(repr(float(x))).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    e10 = exp + len(digits) - 1
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(e10)


def sink_lines(folder):
    acc = collections.defaultdict(lambda: [0, 0])
    for r in load(folder, "keyed_pairs"):
        if r["v"] is not None:
            acc[r["k"]][0] += r["v"]
            acc[r["k"]][1] += 1
    out = []
    for k, (s, c) in acc.items():
        q = abs(s) // c * (1 if s >= 0 else -1)
        out.append((k, ("null" if k is None else k) + "===》" + java_double(float(q))))
    return out


def decode_messages(folder):
    return [(r["topic"], r["partition"], r["offset"], text(r["key"]), text(r["value"]))
            for r in records(folder)]


def filter_contains(folder):
    out = []
    for r in records(folder, "orders"):
        s = text(r["value"])
        if s is not None and "," in s:
            out.append((r["partition"], r["offset"], s))
    return out

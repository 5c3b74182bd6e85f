"""Drift on past failure scores: correctness signal, client buffers, ADWIN, retrain.

ADWIN (Bifet and Gavalda, 2007) is sequential within a key: a client's rows pass
through its detector in arrival order, and clients run in parallel.  The detector's
small state carries over from one batch of feedback to the next.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions.times import local_micros, local_time
from opsight.operators.ordering import top_k_per_group

DRIFT_CUT = 0.5
BUFFER_ROWS = 10_000
RETRAIN_MIN_ROWS = 500
ADWIN_DELTA = 0.001
ADWIN_MAX_BUCKETS = 5
ADWIN_CLOCK = 32
ADWIN_MIN_WINDOW = 10


def correctness(df: DataFrame, score: str = "y_pred_prob", label: str = "y_true") -> DataFrame:
    correct = ((F.col(score) >= DRIFT_CUT) == (F.col(label) == 1)).cast("int")
    return df.withColumn("correct", correct)


def client_buffer(feedback: DataFrame, rows: int = BUFFER_ROWS) -> DataFrame:
    """Latest ``rows`` per client in arrival order (received_at, feedback_id).

    Top-k runs in two phases (per client and hash salt, then per client), so a
    client holding most rows does not sit on one task.
    """
    order = [F.col("received_at").desc(), F.col("feedback_id").desc()]
    return top_k_per_group(feedback, ["client_id"], order, rows, salt_col="feedback_id").drop("rank")


class Adwin:
    """ADWIN2 change detector over values in [0, 1] with an exponential histogram."""

    def __init__(self, delta: float = ADWIN_DELTA, max_buckets: int = ADWIN_MAX_BUCKETS,
                 clock: int = ADWIN_CLOCK, min_window: int = ADWIN_MIN_WINDOW):
        self.delta, self.max_buckets, self.clock, self.min_window = delta, max_buckets, clock, min_window
        self.rows: list[list[list[float]]] = []  # rows[i] = buckets of 2**i items: [total, variance]
        self.width = 0
        self.total = 0.0
        self.variance = 0.0
        self.tick = 0

    def state(self) -> dict:
        return {"rows": self.rows, "width": self.width, "total": self.total, "variance": self.variance,
                "tick": self.tick}

    @classmethod
    def from_state(cls, st: dict, **kw) -> "Adwin":
        a = cls(**kw)
        a.rows, a.width, a.total, a.variance, a.tick = (st["rows"], st["width"], st["total"],
                                                        st["variance"], st["tick"])
        return a

    def _insert(self, x: float) -> None:
        if self.width > 0:
            mean = self.total / self.width
            self.variance += self.width * (x - mean) ** 2 / (self.width + 1)
        self.width += 1
        self.total += x
        if not self.rows:
            self.rows.append([])
        self.rows[0].insert(0, [x, 0.0])
        i = 0
        while i < len(self.rows) and len(self.rows[i]) > self.max_buckets:
            b2 = self.rows[i].pop()
            b1 = self.rows[i].pop()
            n = 2 ** i
            m1, m2 = b1[0] / n, b2[0] / n
            merged = [b1[0] + b2[0], b1[1] + b2[1] + n * n * (m1 - m2) ** 2 / (2 * n)]
            if i + 1 == len(self.rows):
                self.rows.append([])
            self.rows[i + 1].insert(0, merged)
            i += 1

    def _drop_oldest(self) -> None:
        i = len(self.rows) - 1
        b = self.rows[i].pop()
        n = 2 ** i
        self.width -= n
        self.total -= b[0]
        if self.width > 0:
            m_b = b[0] / n
            mean = self.total / self.width
            self.variance -= b[1] + n * self.width * (m_b - mean) ** 2 / (n + self.width)
        else:
            self.variance = 0.0
        if not self.rows[i]:
            self.rows.pop()

    def update(self, x: float) -> bool:
        """Add one value; True when a change is detected (old items dropped)."""
        self._insert(x)
        self.tick += 1
        if self.tick % self.clock != 0 or self.width < self.min_window:
            return False
        changed = False
        reduced = True
        while reduced and self.width > self.min_window:
            reduced = False
            n0, s0 = 0, 0.0
            n1, s1 = self.width, self.total
            var = self.variance / self.width
            for i in range(len(self.rows) - 1, -1, -1):
                for b in reversed(self.rows[i]):
                    n = 2 ** i
                    n0 += n
                    s0 += b[0]
                    n1 -= n
                    s1 -= b[0]
                    if n0 < 5 or n1 < 5:
                        continue
                    m = 1.0 / (1.0 / n0 + 1.0 / n1)
                    L = math.log(2.0 * math.log(self.width) / self.delta)
                    eps = math.sqrt(2.0 * var * L / m) + 2.0 * L / (3.0 * m)
                    if abs(s0 / n0 - s1 / n1) > eps:
                        self._drop_oldest()
                        changed = reduced = True
                        break
                if reduced:
                    break
        return changed


WATCH_SCHEMA = ("kind string, client_id string, feedback_rows long, correct_rows long, drift_signals long, "
                "first_drift_us long, last_drift_us long, feedback_id long, window_width long, window_mean double, "
                "state string")


class _Watch:
    """One client's detector with its totals; ``snapshot`` is a row of ``WATCH_SCHEMA``."""

    def __init__(self, client: str | None, delta: float, state: str | None = None):
        self.client, self.last = client, None
        self.rows = self.correct = self.signals = 0
        self.first_drift = self.last_drift = None
        self.detector = Adwin(delta=delta)
        if state is not None:
            kept = json.loads(state)
            self.detector = Adwin.from_state(kept["detector"], delta=delta)
            self.last = tuple(kept["last"]) if kept["last"] else None
            self.rows, self.correct, self.signals, self.first_drift, self.last_drift = kept["totals"]

    def add(self, received: int, feedback_id: int, correct: int) -> bool:
        """Take one row in arrival order; True when it signals a change.  Rows not after the last one are repeats."""
        if self.last is not None and (received, feedback_id) <= self.last:
            return False
        self.last = received, feedback_id
        self.rows += 1
        self.correct += correct
        if not self.detector.update(float(correct)):
            return False
        self.signals += 1
        self.first_drift = received if self.first_drift is None else self.first_drift
        self.last_drift = received
        return True

    def snapshot(self, kind: str) -> tuple:
        totals = self.rows, self.correct, self.signals, self.first_drift, self.last_drift
        state = None
        if kind == "state":
            state = json.dumps({"detector": self.detector.state(), "last": self.last, "totals": totals})
        width = self.detector.width
        return (kind, self.client, *totals, self.last[1] if self.last else None, width,
                self.detector.total / width if width else None, state)


def watch(signal: DataFrame, before: DataFrame | None = None, delta: float = ADWIN_DELTA) -> DataFrame:
    """Run every client's detector over its rows in arrival order; rows of ``WATCH_SCHEMA``.

    ``signal`` has ``client_id``, ``received_at``, ``feedback_id`` and
    ``correct``.  The result holds one row of kind ``event`` per detected change
    and one of kind ``state`` per client.  States given as ``before`` are taken
    up again, so feedback can be followed batch by batch.  A client's rows pass
    through one task in sorted order, a batch of them at a time; only the
    detector stays in memory.
    """
    rows = signal.select("client_id", local_micros(F.col("received_at")).alias("received"), "feedback_id", "correct",
                         F.lit(None).cast("string").alias("state"))
    if before is not None:
        empty = [F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes[1:4]]
        rows = rows.unionByName(before.where("kind = 'state'").select("client_id", *empty, "state"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(n, {"string": pa.string(), "double": pa.float64()}.get(t, pa.int64()))
                           for n, t in (c.split(" ") for c in WATCH_SCHEMA.split(", "))])
        now = None
        for batch in batches:
            out = []
            for client, received, feedback_id, correct, state in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.client != client:
                    out += [now.snapshot("state")] if now else []
                    now = _Watch(client, delta, state)
                if state is None and now.add(received, feedback_id, correct):
                    out.append(now.snapshot("event"))
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r)) for r in out], schema=kinds)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, now.snapshot("state")))], schema=kinds)

    # The state row of a client has no time and so comes first.
    return (rows.repartition("client_id").sortWithinPartitions("client_id", F.col("received").asc_nulls_first(), "feedback_id")
            .mapInArrow(run, WATCH_SCHEMA))


def drift_events(signal: DataFrame, delta: float = ADWIN_DELTA) -> DataFrame:
    """Change points per client in arrival order: one row per detection."""
    return events(watch(signal, delta=delta))


def events(watched: DataFrame) -> DataFrame:
    """The detected changes among the rows of :func:`watch`."""
    return watched.where("kind = 'event'").select(
        "client_id", F.col("feedback_rows").alias("position"), "feedback_id",
        local_time(F.col("last_drift_us")).alias("received_at"), "window_width", "window_mean")


def drift_totals(watched: DataFrame) -> DataFrame:
    """Rows, correct rows and signals per client, with the times of the first and last signal."""
    return watched.where("kind = 'state'").select(
        "client_id", "feedback_rows", "correct_rows", "drift_signals",
        local_time(F.col("first_drift_us")).alias("first_drift_at"), local_time(F.col("last_drift_us")).alias("last_drift_at"))


def retrain_decision(feedback: DataFrame, events: DataFrame, min_rows: int = RETRAIN_MIN_ROWS,
                     buffer_rows: int = BUFFER_ROWS) -> DataFrame:
    clients = feedback.groupBy("client_id").agg(F.count(F.lit(1)).alias("_n"))
    drifted = events.groupBy("client_id").agg(F.count(F.lit(1)).alias("_events"))
    j = clients.join(drifted, "client_id", "left")
    buf = F.least(F.col("_n"), F.lit(buffer_rows)).cast("long")
    d = F.coalesce(F.col("_events"), F.lit(0)) > 0
    return j.select("client_id", buf.alias("buffer_rows"), d.alias("drifted"),
                    (d & (buf >= min_rows)).alias("retrain"))

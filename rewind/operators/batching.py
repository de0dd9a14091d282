"""Next-fit batching of ordered groups, computed in parallel even inside one group.

A sender fills a batch in order until the next message does not fit, then starts a
new batch; a closed batch is never refilled. Walking a group in order, a message of
``size`` joins the open batch when ``used + size <= limit``. This is a sequential
automaton, so the naive plan runs one task per (slice, destination) group, and a hot
destination (one device may send a third of all events) would then run alone.

This module splits every group into chunks of consecutive rows and computes the
exact result in three passes:

1. The events are range-partitioned and sorted on (group, order). Spark samples the
   keys, so a hot group is spread over many tasks. A chunk is a run of at most
   ``chunk_rows`` consecutive rows of one group inside one data partition.
2. Per chunk (vectorized numpy in ``mapInPandas``), the state a chunk leaves behind
   depends on the incoming open-batch fill ``u`` only through the index ``j1`` of the
   first message that does not fit, and ``j1`` lies in the first fresh batch of the
   chunk. For every candidate ``j1`` the chunk computes the number of batches it
   opens and the fill it leaves; the result is a small step function of ``u``.
3. Per group, a fold over its chunk summaries (tiny, one row per chunk) gives each
   chunk's true incoming fill and batch offset. A last pass re-walks each chunk from
   its known state to label every event, when per-event batches are wanted; it
   streams through Arrow batches, so carried columns such as bodies are never held
   beyond one batch.

A group with a null size or a size above the limit fails: it gets no batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewind.session import checkpoint_root, ship_package

DEFAULT_CHUNK_ROWS = 200_000
# Chunk states are broadcast to the labelling pass only up to this many chunks; above
# it they are joined with a shuffle instead.
MAX_BROADCAST_CHUNKS = 500_000

_PID, _ROW, _SUB = "_nf_pid", "_nf_row", "_nf_sub"
_SIZE, _LIMIT = "_nf_size", "_nf_limit"


# ---------------------------------------------------------------------------
# numpy kernels (one chunk at a time)
# ---------------------------------------------------------------------------


def _prefix(sizes: np.ndarray) -> np.ndarray:
    p = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=p[1:])
    return p


def _next_starts(p: np.ndarray, limit: int) -> np.ndarray:
    """For a batch opened at j, the index where the following batch opens."""
    c = len(p) - 1
    return np.searchsorted(p, p[:c] + limit, side="right") - 1


def summarize_chunk(sizes: np.ndarray, limit: int) -> dict:
    """Step-function summary of one chunk (all sizes within ``0..limit``).

    ``op`` holds the bytes before each first break at which the outcome changes, ``on`` and
    ``ou`` the batches opened and the fill left from there on. The lists are never longer than
    the chunk's first batch, and shorter the more batches the chunk fills: walks that start
    at different breaks meet and then stay together.
    """
    c = len(sizes)
    p = _prefix(sizes)
    nxt = _next_starts(p, limit)
    b1 = int(nxt[0])
    # Outcome for every candidate first break j in 0..min(b1, c-1).
    m = min(b1, c - 1) + 1
    cur = np.arange(m, dtype=np.int64)
    cnt = np.ones(m, dtype=np.int64)
    alive = np.arange(m)
    while alive.size:
        nx = nxt[cur[alive]]
        keep = nx < c
        alive = alive[keep]
        cur[alive] = nx[keep]
        cnt[alive] += 1
    used = p[c] - p[cur]
    change = np.empty(m, dtype=bool)
    change[0] = True
    change[1:] = (cnt[1:] != cnt[:-1]) | (used[1:] != used[:-1])
    return {
        "total": int(p[c]),
        "op": p[:m][change].tolist(),
        "on": cnt[change].tolist(),
        "ou": used[change].tolist(),
    }


def leave_chunk(total: int, op, on, ou, used: int | None, limit: int) -> tuple[int, int]:
    """Batches a chunk opens and the fill it leaves, given the open batch's fill.

    ``used`` is None when no batch is open (the first chunk of a group).
    """
    if used is not None and used + total <= limit:
        return 0, used + total
    k = 0 if used is None else int(np.searchsorted(np.asarray(op), limit - used, side="right")) - 1
    return int(on[k]), int(ou[k])


def label_chunk(sizes: np.ndarray, limit: int, used_in: int, batches_before: int) -> np.ndarray:
    """Batch index of every message of a chunk, given the state it starts from.

    ``used_in < 0`` means no batch is open (the first chunk of a group).
    """
    c = len(sizes)
    p = _prefix(sizes)
    nxt = _next_starts(p, limit)
    out = np.empty(c, dtype=np.int64)
    if used_in < 0:
        j1 = 0
    else:
        j1 = min(int(np.searchsorted(p, limit - used_in, side="right")) - 1, c)
    out[:j1] = batches_before - 1
    b, s = batches_before, j1
    while s < c:
        e = int(nxt[s])
        out[s:e] = b
        b += 1
        s = e
    return out


def next_fit_sequential(sizes: Sequence[int], limit: int) -> list[int]:
    """Plain sequential next-fit, the definition the parallel plan must reproduce."""
    out, used, b = [], None, -1
    for s in sizes:
        if used is None or used + s > limit:
            b += 1
            used = s
        else:
            used += s
        out.append(b)
    return out


# ---------------------------------------------------------------------------
# Spark plumbing
# ---------------------------------------------------------------------------


def _iter_chunks(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Yield runs of equal ``keys`` from a sorted stream of pandas batches.

    Pieces of a run that spans several batches are kept in a list and joined once,
    so a long run costs one copy, not one per batch.
    """
    pending: list[pd.DataFrame] = []
    last_key = None
    for pdf in batches:
        if pdf.empty:
            continue
        pdf = pdf.reset_index(drop=True)
        change = np.zeros(len(pdf), dtype=bool)
        for k in keys:
            v = pdf[k].to_numpy()
            change[1:] |= v[1:] != v[:-1]
        first = tuple(pdf[k].iloc[0] for k in keys)
        change[0] = last_key is None or first != last_key
        starts = np.nonzero(change)[0]
        last_key = tuple(pdf[k].iloc[-1] for k in keys)
        if len(starts) == 0:
            pending.append(pdf)
            continue
        if starts[0] > 0:
            pending.append(pdf.iloc[: starts[0]])
        if pending:
            yield pd.concat(pending, ignore_index=True) if len(pending) > 1 else pending[0]
        for a, b in zip(starts[:-1], starts[1:]):
            yield pdf.iloc[a:b]
        pending = [pdf.iloc[starts[-1]:]]
    if pending:
        yield pd.concat(pending, ignore_index=True) if len(pending) > 1 else pending[0]


def _runs(pdf: pd.DataFrame, keys: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of equal ``keys`` inside one sorted pandas batch."""
    if pdf.empty:
        return
    pdf = pdf.reset_index(drop=True)
    change = np.zeros(len(pdf), dtype=bool)
    change[0] = True
    for k in keys:
        v = pdf[k].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    starts = list(np.nonzero(change)[0]) + [len(pdf)]
    for a, b in zip(starts[:-1], starts[1:]):
        yield pdf.iloc[a:b]


def _sizes(pdf: pd.DataFrame) -> tuple[np.ndarray, bool, int]:
    limit = int(pdf[_LIMIT].iloc[0])
    sz = pdf[_SIZE]
    bad = bool(sz.isna().any()) or bool((sz.fillna(0) > limit).any())
    return sz.fillna(0).to_numpy(dtype=np.int64), bad, limit


@dataclass
class NextFit:
    """Result of :func:`next_fit`.

    ``groups``: one row per group with ``n_rows``, ``n_batches`` (null when failed)
    and ``failed``. ``events``: when requested, every event with ``pos`` (0-based in
    its group), ``batch_idx`` (null in failed groups) and ``group_failed``.
    ``sorted_events``: the checkpointed, range-sorted input, for further aggregates.
    """

    groups: DataFrame
    events: DataFrame | None
    sorted_events: DataFrame
    stored: tuple = ()

    def release(self) -> None:
        """Drop the stored helper tables; anything still needed is recomputed."""
        for df in self.stored:
            df.unpersist()


def next_fit(
    events: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    size_col: str,
    limit,
    carry_cols: Sequence[str] = (),
    per_event: bool = True,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    max_broadcast_chunks: int = MAX_BROADCAST_CHUNKS,
) -> NextFit:
    """Assign next-fit batches to every (group, order)-sorted event.

    ``limit`` is an int or a column name (one limit per group, e.g. per hub).
    Group columns must be non-null. The input is sorted once and checkpointed in
    the cluster's checkpoint folder, so both passes see identical rows.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    gk, ok = list(group_cols), list(order_cols)
    carry = [c for c in carry_cols if c not in gk + ok]
    lim = F.col(limit).cast("long") if isinstance(limit, str) else F.lit(int(limit)).cast("long")
    base = events.select(
        *gk, *ok, *carry, F.col(size_col).cast("long").alias(_SIZE), lim.alias(_LIMIT)
    )
    ordered = base.repartitionByRange(*gk, *ok).sortWithinPartitions(*gk, *ok)
    ordered = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(
        _ROW,
        F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
    )
    ck = ordered.checkpoint(eager=True)
    chunked = ck.withColumn(_SUB, F.floor(F.col(_ROW) / chunk_rows).cast("long"))

    key_fields = [chunked.schema[c] for c in gk]
    summary_schema = T.StructType(
        key_fields
        + [
            T.StructField(_PID, T.IntegerType()),
            T.StructField(_SUB, T.LongType()),
            T.StructField("n_rows", T.LongType()),
            T.StructField("bad", T.BooleanType()),
            T.StructField("lim", T.LongType()),
            T.StructField("total", T.LongType()),
        ]
        + [T.StructField(n, T.ArrayType(T.LongType())) for n in ("op", "on", "ou")]
    )
    chunk_keys = [_PID] + gk + [_SUB]

    def summaries(batches):
        rows = []
        for ch in _iter_chunks(batches, chunk_keys):
            sizes, bad, limit_v = _sizes(ch)
            head = ch.iloc[0]
            row = {c: head[c] for c in gk}
            row.update({_PID: int(head[_PID]), _SUB: int(head[_SUB]), "n_rows": len(ch),
                        "bad": bad, "lim": limit_v})
            if bad:
                row.update({"total": 0, "op": [], "on": [], "ou": []})
            else:
                row.update(summarize_chunk(sizes, limit_v))
            rows.append(row)
            if len(rows) >= 1024:
                yield pd.DataFrame(rows, columns=summary_schema.fieldNames())
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=summary_schema.fieldNames())

    summ = chunked.select(*gk, _PID, _SUB, _SIZE, _LIMIT).mapInPandas(summaries, summary_schema)

    state_schema = T.StructType(
        key_fields
        + [
            T.StructField(_PID, T.IntegerType()),
            T.StructField(_SUB, T.LongType()),
            T.StructField("used_in", T.LongType()),
            T.StructField("batches_before", T.LongType()),
            T.StructField("rows_before", T.LongType()),
            T.StructField("group_failed", T.BooleanType()),
            T.StructField("group_batches", T.LongType()),
            T.StructField("group_rows", T.LongType()),
        ]
    )

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([_PID, _SUB]).reset_index(drop=True)
        failed = bool(pdf["bad"].any())
        used, nb, rows = None, 0, 0
        used_in, nb_before, rows_before = [], [], []
        cols = {n: pdf[n].tolist() for n in ("n_rows", "lim", "total", "op", "on", "ou")}
        for i in range(len(pdf)):
            used_in.append(-1 if used is None else used)
            nb_before.append(nb)
            rows_before.append(rows)
            rows += int(cols["n_rows"][i])
            if not failed:
                opened, used = leave_chunk(*(cols[n][i] for n in ("total", "op", "on", "ou")), used, int(cols["lim"][i]))
                nb += opened
        out = pdf[gk + [_PID, _SUB]].copy()
        out["used_in"] = used_in
        out["batches_before"] = nb_before
        out["rows_before"] = rows_before
        out["group_failed"] = failed
        out["group_batches"] = None if failed else nb
        out["group_rows"] = rows
        return out

    # Derived deterministically from the checkpointed input: storing it is enough.
    states = summ.groupBy(*gk).applyInPandas(fold, state_schema).persist(StorageLevel.MEMORY_AND_DISK)

    groups = states.groupBy(*gk).agg(
        F.first("group_rows").alias("n_rows"),
        F.first("group_batches").alias("n_batches"),
        F.first("group_failed").alias("failed"),
    )
    if not per_event:
        return NextFit(groups, None, ck, (states,))

    n_chunks = states.count()
    st = states.select(*gk, _PID, _SUB, "used_in", "batches_before", "rows_before", "group_failed")
    if n_chunks <= max_broadcast_chunks:
        joined = chunked.join(F.broadcast(st), on=gk + [_PID, _SUB], how="inner")
    else:
        joined = (
            chunked.join(st, on=gk + [_PID, _SUB], how="inner")
            .repartition(_PID)
            .sortWithinPartitions(_PID, *gk, _ROW)
        )

    out_fields = [f for f in chunked.schema.fields if f.name in gk + ok + carry]
    label_schema = T.StructType(
        out_fields
        + [
            T.StructField("size", T.LongType()),
            T.StructField("pos", T.LongType()),
            T.StructField("batch_idx", T.LongType()),
            T.StructField("group_failed", T.BooleanType()),
        ]
    )
    names = [f.name for f in out_fields]

    def label(batches):
        # Streams piece by piece (a run of one chunk inside one Arrow batch), carrying the
        # open batch across pieces, so bodies are never gathered beyond one Arrow batch.
        current, used, nb, pos, failed = None, None, 0, 0, False
        for pdf in batches:
            for piece in _runs(pdf, chunk_keys):
                head = piece.iloc[0]
                key = tuple(head[k] for k in chunk_keys)
                if key != current:
                    current = key
                    failed = bool(head["group_failed"])
                    used = None if int(head["used_in"]) < 0 else int(head["used_in"])
                    nb, pos = int(head["batches_before"]), int(head["rows_before"])
                sizes, _bad, limit_v = _sizes(piece)
                out = piece[names].copy()
                out["size"] = piece[_SIZE]
                out["pos"] = pos + np.arange(len(piece), dtype=np.int64)
                pos += len(piece)
                if failed:
                    out["batch_idx"] = None
                else:
                    labels = label_chunk(sizes, limit_v, -1 if used is None else used, nb)
                    last = int(labels[-1])
                    in_last = int(sizes[labels == last].sum())
                    used = used + in_last if (used is not None and last == nb - 1) else in_last
                    nb = last + 1
                    out["batch_idx"] = labels
                out["group_failed"] = failed
                yield out

    labelled = joined.select(
        *names, _PID, _SUB, _ROW, _SIZE, _LIMIT, "used_in", "batches_before", "rows_before",
        "group_failed",
    ).mapInPandas(label, label_schema)
    return NextFit(groups, labelled, ck, (states,))

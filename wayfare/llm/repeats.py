"""Removal of long byte strings that a corpus has already seen.

Every string of ``width`` bytes that also starts earlier (in a document with
a smaller id, or earlier in the same one) is removed; overlapping strings
remove their union. A suffix array of a whole corpus does not fit a task, so
the corpus is first cut where equal strings must meet:

1. Each window of ``width`` bytes has an anchor, its 16-byte gram with the
   smallest hash. Equal windows have equal anchors, and a run of
   neighbouring windows with one anchor is a segment of under
   ``2 * width`` bytes. Anchors are shuffled as numbers, without text.
2. Equal segments keep their first copy; the later ones are repeats as a
   whole. That happens inside the reading task before the shuffle, so a
   passage that fills a third of the corpus sends one row per task.
3. Where different segments share an anchor, their texts are brought
   together, aligned at it, and sorted column by column: each round puts one
   more symbol of every segment in front of what it has inserted before, and
   updates the order of the suffixes (the positional Burrows-Wheeler
   transform of the collection) and the common prefixes of neighbours.
   Neighbours that share ``width`` bytes are the repeats.

Spark's shuffle files take the place of the sequential external files of the
disk-based construction: a task reads its segments in anchor order and holds
one block of whole anchors at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.batches import mixed, ranges, text_slices
from wayfare.session import scratch_path

GRAM = 16
BLOCK_BYTES = 4 << 20
#: Text hashed at a time; the arrays made of it should fit a core's cache.
READ_BYTES = 1 << 18
#: Anchors with more different segments are compared window by window.
WIDE = 20_000
#: Rows that a reading task gathers before it merges equal segments.
MERGE_ROWS = 2_000_000

_PLACES = "anchor long, segment long, doc_id long, start long, stop long, ahead int, state int"
_PIECES = "anchor long, doc_id long, start long, stop long, ahead long, piece binary"
REPEAT, OPEN, OPEN_WIDE = 1, 2, 3


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    h = _BYTE_VALUES[data]
    n = 1
    while n < GRAM:
        h = h[:-n] * np.uint64(0x94D049BB133111EB) + h[n:]
        h ^= h >> np.uint64(31)
        n *= 2
    return h * np.uint64(0xBF58476D1CE4E5B9)


def _window_minima(h: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` neighbours."""
    size = 1
    while size * 2 <= n:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[:len(h) - (n - size)], h[n - size:]) if n > size else h


def _segments(data, begin, end, width):
    """Arrays (row, start, stop, anchor, content hash, ahead) of all segments:
    the windows that start from ``start`` to before ``stop`` share the anchor
    that lies ``ahead`` bytes after ``start``."""
    empty = np.zeros(0, np.int64)
    if len(data) < width:
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64), empty
    h = _gram_hashes(data)
    where = np.arange(len(h), dtype=np.uint64)
    low = np.uint64((1 << 28) - 1)
    best = _window_minima((h & ~low) | (where & low), width - GRAM + 1)
    cut = np.zeros(len(best) + 1, bool)
    cut[1:-1] = best[1:] != best[:-1]
    cut[begin[begin < len(best)]] = True
    last = np.maximum(end - width + 1, begin)
    cut[last[last < len(best)]] = True
    cut[len(best)] = True
    cut[0] = True
    edge = np.flatnonzero(cut)
    start, stop = edge[:-1], edge[1:]
    row = np.searchsorted(begin, start, "right") - 1
    inside = start + width <= end[row]
    row, start, stop = row[inside], start[inside], stop[inside]
    ahead = (best[start] - start.astype(np.uint64)) & low
    anchor = h[start + ahead.astype(np.int64)]
    # A segment's hash sums its grams' hashes, weighted by their place.
    total = np.zeros(len(h) + 1, np.uint64)
    power = np.full(len(h), 0x9E3779B97F4A7C15 | 1, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    np.cumsum(mixed(h) * power, out=total[1:])
    last_gram = stop + width - GRAM
    content = (total[last_gram] - total[start]) * power[len(h) - 1 - start]
    content = mixed(content * _inverse_shift(len(h)) + (stop - start).astype(np.uint64))
    return row, start, stop, anchor, content, ahead.astype(np.int64)


def _inverse_shift(n: int) -> np.uint64:
    """Takes out the power that depends on the slice's length, so that equal
    segments have equal hashes in every slice."""
    return np.uint64(pow(pow(0x9E3779B97F4A7C15 | 1, n - 1, 1 << 64), -1, 1 << 64))


def _first_copies(anchor, content, doc, start):
    """Order by segment and place, and which rows repeat the row of another place."""
    order = np.lexsort((start, doc, content, anchor))
    a, c, d, s = anchor[order], content[order], doc[order], start[order]
    same = np.zeros(len(order), bool)
    same[1:] = (a[1:] == a[:-1]) & (c[1:] == c[:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] = same[1:] & (d[1:] == d[:-1]) & (s[1:] == s[:-1])
    return order[~twice], same[~twice]


def _table(anchor, content, doc, start, stop, ahead, state):
    return pa.RecordBatch.from_arrays(
        [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (anchor, content)]
        + [pa.array(x.astype(np.int64)) for x in (doc, start, stop)]
        + [pa.array(x.astype(np.int32)) for x in (ahead, state)],
        names=["anchor", "segment", "doc_id", "start", "stop", "ahead", "state"])


def _locate(width):
    def merged(parts):
        parts = [np.concatenate(x) for x in zip(*parts)]
        order, repeat = _first_copies(*parts[:4])
        anchor, content, doc, start, stop, ahead = (x[order] for x in parts)
        # Settled rows travel under a key of their own, not under the common anchor.
        own = mixed(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64))
        return _table(np.where(repeat, own, anchor), content, doc, start, stop, ahead,
                      np.where(repeat, REPEAT, 0))

    def run(batches):
        parts, rows = [], 0
        for part, data, begin, end in text_slices(batches, slice_bytes=READ_BYTES):
            ids = part.column(0).to_numpy(zero_copy_only=False)
            row, start, stop, anchor, content, ahead = _segments(data, begin, end, width)
            parts.append((anchor, content, ids[row].astype(np.int64), start - begin[row],
                          stop - begin[row], ahead))
            rows += len(row)
            if rows >= MERGE_ROWS:
                yield merged(parts)
                parts, rows = [], 0
        if parts:
            yield merged(parts)
    return run


def whole_groups(batches, key: str, enough: int = 1):
    """Regroup record batches sorted by ``key`` so that none splits a key;
    each has at least ``enough`` rows, except the last."""
    held: list = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < enough:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        first = int(np.flatnonzero(keys == keys[-1])[0])
        if first == 0 and len(held) > 1 and held[-2].column(
                batch.schema.get_field_index(key))[-1].as_py() == keys[0]:
            continue
        held[-1] = batch.slice(0, first)
        if rows > batch.num_rows or first:
            yield pa.Table.from_batches(held)
        held, rows = [batch.slice(first)], batch.num_rows - first
    if rows:
        yield pa.Table.from_batches(held)


def _settle(wide):
    """Later copies of a segment are repeats; first copies of different
    segments under one anchor stay open."""
    def run(batches):
        for table in whole_groups(batches, "anchor", 50_000):
            columns = [table.column(i).to_numpy() for i in range(7)]
            done = columns[-1] == REPEAT
            yield _table(*(x[done] for x in columns))
            columns = [x[~done] for x in columns[:-1]]
            order, repeat = _first_copies(*columns[:4])
            columns = [x[order] for x in columns]
            _, group = np.unique(columns[0], return_inverse=True)
            variants = np.bincount(group, ~repeat)[group] if len(group) else group
            state = np.where(repeat, REPEAT, np.where(variants > wide, OPEN_WIDE,
                                                      np.where(variants > 1, OPEN, 0)))
            yield _table(*(x[state > 0] for x in [*columns, state]))
    return run


def _cut_out(width):
    """Texts of the open segments; those under a very common anchor fall
    into single windows, each under its own hash."""
    def run(batches):
        for batch in batches:
            keys, docs, starts, stops, aheads, texts = [], [], [], [], [], []
            ids, text, places = (batch.column(i) for i in range(3))
            for i in np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False)):
                body = (text[i].as_py() or "").encode()
                for p in places[i].as_py():
                    if p["stop"] + width - 1 > len(body):
                        continue
                    step = 1 if p["state"] == OPEN_WIDE else p["stop"] - p["start"]
                    for start in range(p["start"], p["stop"], step):
                        piece = body[start:start + step + width - 1]
                        keys.append(p["anchor"] if p["state"] == OPEN else
                                    int.from_bytes(_digest(piece), "little", signed=True))
                        docs.append(ids[i].as_py())
                        starts.append(start)
                        stops.append(start + step)
                        aheads.append(p["ahead"] if p["state"] == OPEN else 0)
                        texts.append(piece)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (keys, docs, starts, stops, aheads)]
                + [pa.array(texts, pa.binary())],
                names=["anchor", "doc_id", "start", "stop", "ahead", "piece"])
    return run


def _digest(piece: bytes) -> bytes:
    import hashlib
    return hashlib.blake2b(piece, digest_size=8).digest()


def column_order(grid: np.ndarray):
    """Sort aligned texts column by column, from the last column to the first.

    ``grid`` has a row for each text and 0 where it has no byte. After each
    column this yields (column, order, shared): the rows ordered by what
    stands from this column on, and the bytes each shares there with the row
    before it. A round puts one symbol in front of every text: a stable sort
    of the previous order by that symbol gives the new one, and two
    neighbours share one byte more than the least shared between them before.
    """
    columns = np.ascontiguousarray(grid.T)
    order = np.arange(len(grid))
    shared = np.zeros(len(grid) + 1, np.uint8)
    for k in range(len(columns) - 1, -1, -1):
        symbol = columns[k][order]
        by = np.argsort(symbol, kind="stable")
        symbol = symbol[by]
        same = symbol[1:] == symbol[:-1]
        apart = np.flatnonzero(same & (by[1:] != by[:-1] + 1))
        grown = np.zeros_like(shared)
        grown[1:-1][same] = shared[by[1:][same]] + np.uint8(1)
        if len(apart):
            apart = apart[np.argsort(by[apart])]
            pairs = np.empty(2 * len(apart), np.int64)
            pairs[0::2], pairs[1::2] = by[apart] + 1, by[apart + 1] + 1
            grown[apart + 1] = np.minimum.reduceat(shared, pairs)[::2] + np.uint8(1)
        order, shared = order[by], grown
        yield k, order, shared[:-1]


def _compare(width, block_bytes):
    """Repeated windows among the segments of each anchor."""
    middle = width - GRAM

    def block(table):
        doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        run = table.column("stop").to_numpy() - start
        ahead = table.column("ahead").to_numpy()
        data = np.frombuffer(b"".join(table.column("piece").to_pylist()), np.uint8)
        length = run + width - 1
        grid = np.zeros((len(doc), middle + width), np.uint8)
        shift = np.arange(len(doc)) * grid.shape[1] + middle - ahead
        grid.ravel()[ranges(shift, length)] = data + np.uint8(1)
        rank = np.empty(len(doc), np.int64)
        rank[np.lexsort((start + ahead, doc))] = np.arange(len(doc))
        repeat = np.zeros((len(doc), middle + 2), bool)
        for k, order, shared in column_order(grid):
            if k > middle:
                continue
            # Columns without a byte count as equal; whole windows have none.
            starts = (k >= middle - ahead[order]) & (k < middle - ahead[order] + run[order])
            alike = (shared >= width) & starts
            if not alike.any():
                continue
            head = ~alike
            alike[:-1] |= alike[1:]
            rows, head = order[alike], head[alike]
            group = np.cumsum(head) - 1
            first = np.minimum.reduceat(rank[rows], np.flatnonzero(head))[group]
            repeat[rows[rank[rows] != first], k] = True
        edge = np.flatnonzero(np.diff(repeat.ravel(), prepend=False))
        row, low = np.divmod(edge[0::2], middle + 2)
        high = edge[1::2] - row * (middle + 2)
        begin = start[row] + ahead[row] - middle
        return pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in (doc[row], begin + low, begin + high)],
            names=["doc_id", "start", "stop"])

    def run(batches):
        for table in whole_groups(batches, "anchor", max(1, block_bytes // (2 * width))):
            yield block(table)
    return run


def _strip(width):
    def run(batches):
        for batch in batches:
            ids, text, places = (batch.column(i) for i in range(3))
            kept, spans = [], []
            marked = places.is_valid().to_numpy(zero_copy_only=False)
            for i in range(batch.num_rows):
                body = (text[i].as_py() or "").encode()
                if not marked[i]:
                    kept.append(body)
                    spans.append([])
                    continue
                runs: list = []
                for p in sorted((p["start"], p["stop"] + width - 1) for p in places[i].as_py()):
                    if runs and p[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], p[1])
                    else:
                        runs.append(list(p))
                out, at = [], 0
                for a, b in runs:
                    out.append(body[at:a])
                    at = b
                kept.append(b"".join(out) + body[at:])
                spans.append([{"begin": a, "end": min(b, len(body))} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "kept", "removed"])
    return run


def remove_repeats(docs: DataFrame, width: int = 100, wide: int = WIDE,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents without the byte strings of ``width`` bytes seen earlier.

    Takes ``doc_id`` (integer, unique) and ``text``; other columns are left
    out. Returns ``doc_id``, ``kept`` (the remaining bytes) and ``removed``
    (spans ``begin``, ``end`` of the removed bytes, in order). A NULL or short
    text keeps all its bytes. Rows without an id are returned unchanged and
    compared with none; a row given twice counts once. An empty table gives
    an empty result.
    """
    if not GRAM < width < 128:
        raise ValueError("width must be from 17 to 127 bytes")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    places = (docs.where(F.col("doc_id").isNotNull()).mapInArrow(_locate(width), _PLACES)
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_settle(wide), _PLACES))
    # Written as a compressed table: a checkpoint of these rows takes three times the space.
    table = scratch_path(docs.sparkSession, "repeats")
    places.drop("segment").write.parquet(table)
    places = docs.sparkSession.read.parquet(table)
    open_places = (places.where(F.col("state") != REPEAT).groupBy("doc_id")
                   .agg(F.collect_list(F.struct("anchor", "start", "stop", "ahead", "state")).alias("places")))
    found = (docs.join(open_places.hint("shuffle_hash"), "doc_id", "left")
             .select("doc_id", "text", "places")
             .mapInArrow(_cut_out(width), _PIECES)
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(width, block_bytes), "doc_id long, start long, stop long"))
    repeats = (places.where(F.col("state") == REPEAT).select("doc_id", "start", "stop")
               .unionByName(found).groupBy("doc_id")
               .agg(F.collect_list(F.struct("start", "stop")).alias("places")))
    return (docs.join(repeats.hint("shuffle_hash"), "doc_id", "left")
            .select("doc_id", "text", "places")
            .mapInArrow(_strip(width), "doc_id long, kept binary, "
                        "removed array<struct<begin: long, end: long>>"))


def repeated_passages(spark, root) -> DataFrame:
    """Per document, how much of its text repeats 100-byte strings seen
    earlier in the corpus, and the digest of what is left."""
    result = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    lengths = F.transform("removed", lambda s: s["end"] - s["begin"])
    removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)
    return result.select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

"""Near copies by SimHash fingerprints that differ in a few bits.

Fingerprints are compared around anchors, the words of a covering code. The
code joins perfect codes over blocks of bits: in each block every word lies
within the code's radius of exactly one codeword, its nearest. Suppose two
fingerprints differ in at most ``bits`` bits. The nearest anchor of the one
then is, block by block, within the radius of the other, exceeded by no more
than ``bits`` in all. So every fingerprint is copied to all anchors within
these distances, and at each anchor those whose nearest one it is are
compared with all others. Each pair that links is found, and reported once.

Fingerprints spread over 2 ** 28 anchors in some 90 copies each, of 16 bytes,
however long the texts are. No fingerprint has more than 2,080 others within
two bits, so links grow in proportion to the documents.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wayfare.llm.batches import pieces, ranges, text_slices
from wayfare.llm.components import connected_components, looked_up, stored
from wayfare.llm.repeats import whole_groups

#: Seed of the shingle hashes.
SEED = 42
#: Cyclic codes of the blocks (length, generator polynomial, covering radius):
#: the binary Golay code twice and a Hamming code. The other bits have no anchor.
CODES = [(23, 0b101011100011, 3), (23, 0b101011100011, 3), (7, 0b1011, 1)]
#: Pairs compared at once.
PAIRS = 1 << 21


def _shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    line = b" ".join(words)
    stop = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.concatenate([[0], stop[:-1] + 1])
    n = len(words) - size + 1
    spans = map(slice, start[:n].tolist(), stop[size - 1:].tolist())
    return np.fromiter(map(xxh64_intdigest, map(line.__getitem__, spans), repeat(SEED)), np.uint64, n)


def fingerprint(text: bytes, size: int = 3) -> int:
    """The majority of each bit over the hashes of all word shingles.

    ASCII letters count in lower case. A text with fewer than ``size`` words
    has them as one shingle; one without words has the fingerprint 0.
    """
    ones, n, words = np.zeros(64, np.int64), 0, []
    for piece in pieces(text):
        words = words[max(0, len(words) - size + 1):] + piece.lower().split()
        if len(words) >= size:
            h = _shingle_hashes(words, size)
            n += len(h)
            ones += np.unpackbits(h.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    if not n:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _fingerprints(size):
    def run(batches):
        for part, data, begin, end in text_slices(batches):
            marks = np.fromiter((fingerprint(data[b:e].tobytes(), size) for b, e in zip(begin, end)),
                                np.uint64, len(begin))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(marks.view(np.int64))],
                                             names=["doc_id", "fingerprint"])
    return run


@cache
def _cosets(length: int, generator: int, radius: int, bits: int):
    """Flips that lead from a word to its codewords, by the word's syndrome.

    Returns the syndrome of each single bit, all flips within ``radius`` +
    ``bits`` and by how much each exceeds the radius, both in the order of
    (syndrome, excess), each syndrome's first flip, and the number of its
    flips up to each excess.
    """
    check = generator.bit_length() - 1
    single = []
    value = 1
    for _ in range(length):
        single.append(value)
        value <<= 1
        if value >> check:
            value ^= generator
    flips = [(0, 0, 0)]
    for weight in range(1, radius + bits + 1):
        for places in combinations(range(length), weight):
            syndrome = flip = 0
            for p in places:
                syndrome ^= single[p]
                flip |= 1 << p
            flips.append((syndrome, max(0, weight - radius), flip))
    syndrome, excess, flip = np.array(sorted(flips)).T
    first = np.searchsorted(syndrome, np.arange(1 << check))
    upto = np.stack([np.bincount(syndrome[excess <= e], minlength=1 << check) for e in range(bits + 1)], axis=1)
    return single, flip.astype(np.uint64), excess, first, upto


def anchors(marks: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for all anchors within reach of fingerprints ``marks``;
    with ``bits`` = 0 exactly the nearest anchor of each."""
    row, left = np.arange(len(marks)), np.full(len(marks), bits)
    anchor = np.zeros(len(marks), np.uint64)
    shift = 0
    for length, generator, radius in CODES:
        single, flip, excess, first, upto = _cosets(length, generator, radius, bits)
        word = marks >> np.uint64(shift) & np.uint64((1 << length) - 1)
        syndrome = np.zeros(len(marks), np.int64)
        for p, value in enumerate(single):
            syndrome ^= np.where(word >> np.uint64(p) & np.uint64(1), value, 0)
        n = upto[syndrome[row], left]
        at = ranges(first[syndrome[row]], n)
        row, left, anchor = np.repeat(row, n), np.repeat(left, n) - excess[at], np.repeat(anchor, n)
        anchor |= (word[row] ^ flip[at]) << np.uint64(shift)
        shift += length
    return row, anchor


def _spread(bits):
    def run(batches):
        for batch in batches:
            marks = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            row, anchor = anchors(marks, bits)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(marks[row].view(np.int64))],
                                             names=["anchor", "fingerprint"])
    return run


def _compare(bits):
    """Links between the fingerprints nearest to each anchor and all others there."""
    def run(batches):
        for table in whole_groups(batches, "anchor", 50_000):
            anchor, marks = (table.column(i).to_numpy().view(np.uint64) for i in range(2))
            head = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            size = np.diff(np.concatenate([head, [len(anchor)]]))
            group = np.repeat(np.arange(len(head)), size)
            home = np.flatnonzero(size[group] > 1)
            home = home[anchors(marks[home], 0)[1] == anchor[home]]
            todo = np.cumsum(size[group[home]])
            for part in np.split(home, np.searchsorted(todo, np.arange(PAIRS, todo[-1] if len(todo) else 0, PAIRS))):
                n = size[group[part]]
                one, other = np.repeat(marks[part], n), marks[ranges(head[group[part]], n)]
                near = (np.bitwise_count(one ^ other) <= bits) & (one < other)
                yield pa.RecordBatch.from_arrays([pa.array(one[near].view(np.int64)), pa.array(other[near].view(np.int64))],
                                                 names=["a", "b"])
    return run


def link_fingerprints(docs: DataFrame, size: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents link when their fingerprints of ``size``-word shingles differ
    in at most ``bits`` bits; ``component_id`` is the smallest id that links
    lead to. NULL, empty and blank texts have the fingerprint 0 and link like
    any other. Texts are read whole, however long. Repeated rows each have
    their row. Rows without an id take part, but give no component its name:
    it is NULL where no row has an id. Extra columns are ignored.
    """
    marks = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _fingerprints(size), "doc_id long, fingerprint long"))
    classes = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")))
    links = (classes.select("fingerprint").mapInArrow(_spread(bits), "anchor long, fingerprint long")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(bits), "a long, b long"))
    linked = connected_components(links).toDF("fingerprint", "component")
    named = linked.join(classes, "fingerprint").groupBy("component").agg(F.min("least").alias("named"))
    classes = (classes.join(linked.join(named, "component"), "fingerprint", "left")
               .select("fingerprint", F.coalesce("named", "least").alias("component_id"), "n"))
    return looked_up(marks, stored(classes), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark, root) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    return link_fingerprints(spark.read.parquet(f"{root}/documents.parquet"))

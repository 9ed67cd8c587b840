"""Groups of documents whose word shingles have a high Jaccard similarity.

The join is exact, apart from collisions of 64-bit hashes:

1. Documents with equal shingle sets are one document from here on.
2. Similar documents are brought into groups. If two sets differ in at most
   d shingles and the shingles are dealt by hash into more than d parts, some
   parts are equal; a key for each part makes the two meet. Small sets use
   their shingles as keys. As similar sets share many keys, each set gives up
   its most common ones, so that a passage found in many documents does not
   bring these together. Only keys are shuffled.
3. Within a group, documents are sorted into small families by their
   smallest shingle, and a token-group matrix holds the union of each
   family's shingles. The overlap of a document with that union bounds its
   similarity to every member, so only families that reach the threshold are
   opened and compared shingle by shingle.

A search moves from a document to those it links with and never looks again
at one it has reached, so a family of many copies costs about one comparison
for each copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.batches import mixed, ranges, text_slices, word_hashes
from wayfare.llm.components import connected_components, stored
from wayfare.llm.repeats import whole_groups

#: Sets below this size meet by their shingles.
SMALL_SET = 40
CLASS_RATIO = 1.3
#: Shingles that are compared in one task; larger groups are divided.
BLOCK_SHINGLES = 4_000_000
#: Text of small groups that are compared at once.
GROUPS_BYTES = 8 << 20
FAMILY = 32
#: Ids that are broadcast at most, at about 60 bytes each.
BROADCAST_IDS = 2_000_000
_READ_BYTES = 1 << 19


def shingles(data, begin, end, size):
    """(row, hash) of the distinct word shingles of every row, sorted.

    Words are runs of bytes other than white space, ASCII letters in lower
    case. A row with fewer than ``size`` words has them as one shingle.
    """
    n = len(data)
    none = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if not n:
        return none
    row, _, h = word_hashes(data, begin)
    if not len(h):
        return none
    count = np.bincount(row, minlength=len(begin))
    first = np.cumsum(count) - count
    per_row = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    at = ranges(first, per_row)
    row = np.repeat(np.arange(len(begin)), per_row)
    last = (first + count)[row]
    out = np.zeros(len(at), np.uint64)
    for j in range(size):
        there = at + j < last
        out = mixed(out * np.uint64(0x94D049BB133111EB)
                    + np.where(there, h[np.minimum(at + j, len(h) - 1)], np.uint64(j + 1)))
    order = np.lexsort((out, row))
    row, out = row[order], out[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (out[1:] != out[:-1])
    return row[new], out[new]


def _classes(percent: int, largest: int):
    """Size classes: (smallest set, parts, spare parts) with every pair of
    similar sets, the smaller one in the class, equal in ``spare`` parts."""
    low, out = SMALL_SET, []
    while low <= largest:
        high = max(low + 1, int(low * CLASS_RATIO))
        differ = (high - 1) * (100 - percent) // percent
        spare = 2
        for _ in range(4):     # more spare parts than are ever likely to be empty
            parts = differ + spare
            empty = parts * np.exp(-low / parts)
            spare = 2 + int(empty + 6 * np.sqrt(empty))
        out.append((low, differ + spare, spare))
        low = high
    return out


def meeting_keys(h, count, percent):
    """(row, key, least) with a way to meet for any two similar, different sets.

    A set has some keys for each way. Two similar sets share, in one way at
    least, as many keys as either set's ``least`` for that way, which is 1 or more.
    """
    first = np.cumsum(count) - count
    rows, keys, shared = [], [], []
    least = -(-count * percent // 100)                       # smallest similar set
    # A set meets one that is smaller, or larger by a shingle at least.
    small = np.flatnonzero((least < SMALL_SET) & (100 * count >= percent * (count + 1)))
    rows.append(np.repeat(small, count[small]))
    keys.append(h[ranges(first[small], count[small])])
    shared.append(least[rows[0]])
    plans = _classes(percent, int(count.max(initial=0)))
    lows = np.array([p[0] for p in plans] + [1 << 62])
    for c, (low, parts, spare) in enumerate(plans):
        mine = np.flatnonzero((count >= low) & (least < lows[c + 1]))
        if not len(mine):
            continue
        n = count[mine]
        token = mixed(h[ranges(first[mine], n)] + np.uint64(1))
        part = (token >> np.uint64(33)).astype(np.int64) % parts
        slot = np.repeat(np.arange(len(mine)) * parts, n) + part
        sums = np.zeros(len(mine) * parts, np.uint64)
        np.add.at(sums, slot, token)
        filled = np.zeros(len(sums), bool)
        filled[slot] = True
        filled = filled.reshape(-1, parts)
        # Empty parts count only where all equal parts could be empty ones.
        empty = parts - filled.sum(axis=1)
        used = filled | (empty >= spare)[:, None]
        r, p = np.nonzero(used)
        rows.append(mine[r])
        shared.append(np.maximum(spare - empty, 1)[r])
        keys.append(mixed(sums.reshape(-1, parts)[r, p] + mixed(
            np.uint64(c + 1) * np.uint64(1 << 32) + p.astype(np.uint64))))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(shared)


def _signatures(row, h, rows):
    """Number of shingles and two sums of their hashes for every row."""
    count = np.bincount(row, minlength=rows)
    first = np.cumsum(count) - count
    total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (h, mixed(h + np.uint64(7)))]
    return count, *((t[first + count] - t[first]).view(np.int64) for t in total)


def _profile(size):
    def run(batches):
        for part, data, begin, end in text_slices(batches, slice_bytes=_READ_BYTES):
            sums = _signatures(*shingles(data, begin, end, size), len(begin))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x.astype(np.int64)) for x in sums)],
                                             names=["doc_id", "n_shingles", "sum_a", "sum_b"])
    return run


def _keys(size, percent):
    """Keys of every set; of equal sets that a task reads only the first has some."""
    def run(batches):
        seen: set = set()
        for part, data, begin, end in text_slices(batches, slice_bytes=_READ_BYTES):
            row, h = shingles(data, begin, end, size)
            count, one, two = _signatures(row, h, len(begin))
            fresh = np.zeros(len(begin), bool)
            for i, signature in enumerate(zip(one.tolist(), two.tolist())):
                if signature not in seen:
                    seen.add(signature)
                    fresh[i] = True
            h, count = h[fresh[row]], count[fresh]
            key_row, key, least = meeting_keys(h, count, percent)
            doc = part.column(0).to_numpy(zero_copy_only=False)[fresh]
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc[key_row].astype(np.int64)),
                                              pa.array(least)], names=["key", "doc_id", "least"])
    return run


def _meetings(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between documents that lead from each to all similar ones.

    Two similar sets share ``least`` keys or more. Of these, the one that the
    fewest sets have is still there if each set gives up the ``least`` - 1 keys
    that most others have. So documents do not meet by a common passage only.
    """
    keys = docs.where("doc_id is not null").mapInArrow(_keys(size, percent), "key long, doc_id long, least long")
    others = Window.partitionBy("key")
    shared = keys.withColumn("often", F.count("*").over(others)).where("often > 1")
    common_first = Window.partitionBy("doc_id", "least").orderBy(F.desc("often"), "key")
    left = shared.withColumn("rank", F.row_number().over(common_first)).where("rank >= least")
    return left.select(F.col("doc_id").alias("a"), F.min("doc_id").over(others).alias("b")).where("a != b")


def link_group(doc: np.ndarray, tokens: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """The smallest linked document of each, by a token-group matrix.

    Document i has the sorted ``tokens[at[i]:at[i + 1]]``.
    """
    size = np.diff(at)
    order = np.argsort(tokens[np.minimum(at[:-1], len(tokens) - 1)], kind="stable")
    smallest = tokens[at[:-1]][order]
    place = np.arange(len(order))
    head = np.ones(len(order), bool)
    head[1:] = smallest[1:] != smallest[:-1]
    since = place - np.maximum.accumulate(np.where(head, place, 0))
    family = np.empty(len(order), np.int64)
    family[order] = np.cumsum(head | (since % FAMILY == 0)) - 1
    members = np.split(order, np.flatnonzero(np.diff(family[order])) + 1)
    _, code = np.unique(tokens, return_inverse=True)
    n_families = len(members)
    # The matrix, sparse: for each token the families that have it.
    cell = np.unique(code * n_families + np.repeat(family, size))
    column = cell % n_families
    pointer = np.searchsorted(cell // n_families, np.arange(code.max() + 2))
    waiting = np.ones(len(doc), bool)
    open_members = np.bincount(family, minlength=n_families)
    mark = np.zeros(code.max() + 1, bool)
    leader = doc.copy()
    for seed in np.argsort(doc, kind="stable"):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        open_members[family[seed]] -= 1
        queue = [seed]
        while queue:
            q = queue.pop()
            own = code[at[q]:at[q + 1]]
            n = pointer[own + 1] - pointer[own]
            overlap = np.bincount(column[ranges(pointer[own], n)], minlength=n_families)
            good = np.flatnonzero((100 * overlap >= percent * len(own)) & (open_members > 0))
            if not len(good):
                continue
            near = np.concatenate([members[g] for g in good])
            near = near[waiting[near]]
            mark[own] = True
            total = np.add.reduceat(mark[code[ranges(at[near], size[near])]].astype(np.int64),
                                    np.cumsum(size[near]) - size[near])
            mark[own] = False
            linked = near[100 * total >= percent * (len(own) + size[near] - total)]
            waiting[linked] = False
            np.subtract.at(open_members, family[linked], 1)
            leader[linked] = doc[seed]
            queue.extend(linked)
    return leader


def _some_groups(tables, most: int):
    """Parts of tables sorted by ``place``: whole places, several of them only
    if their texts have at most ``most`` bytes together."""
    for table in tables:
        place = table["place"].to_numpy()
        size = np.cumsum(pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy().astype(np.int64))
        stops = [*(np.flatnonzero(place[1:] != place[:-1]) + 1), len(place)]
        first, before = 0, 0
        for stop, following in zip(stops, [*stops[1:], None]):
            if following is None or size[following - 1] - before > most:
                yield table.slice(first, stop - first)
                first, before = stop, size[stop - 1]


def _link(size, percent):
    def run(batches):
        for table in _some_groups(whole_groups(batches, "place", 2_000), GROUPS_BYTES):
            docs, counts, hashes = [], [], []
            for part, data, begin, end in text_slices(table.to_batches(), slice_bytes=_READ_BYTES):
                row, h = shingles(data, begin, end, size)
                docs.append(part.column(0).to_numpy())
                counts.append(np.bincount(row, minlength=len(begin)))
                hashes.append(h)
            doc = np.concatenate(docs)
            at = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            leader = link_group(doc, np.concatenate(hashes), at, percent)
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(leader)], names=["a", "b"])
    return run


def _places(members: DataFrame, profile: DataFrame, percent: int, block: int) -> DataFrame:
    """``doc_id`` and every ``place`` where it is compared, from ids and set sizes only.

    A group is one place unless its sets have more than ``block`` shingles
    together. Such a group is divided by set size: similar sets differ by a
    bounded ratio, so they meet if each goes to its own size class and the one
    below. Where a class is too large as well, it is dealt into parts of half a
    block, and each two parts meet.
    """
    sized = stored(members.join(profile.select("doc_id", "n_shingles"), "doc_id").distinct())
    total = F.sum("n_shingles")
    large = stored(sized.groupBy("root").agg(total.alias("all")).where(F.col("all") > block).select("root"))
    # A little more than the ratio, so that rounding parts no similar sets.
    level = F.floor(F.log("n_shingles") / float(np.log(100.1 / percent)))
    classes = stored(sized.join(large, "root").withColumn("level", F.explode(F.array(level, level - 1))))
    parts = classes.groupBy("root", "level").agg(
        F.when(total <= block, 1).otherwise(F.ceil(2 * total / block)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64(
        "root", "level", F.least(own, other), F.greatest(own, other)))
    return sized.join(large, "root", "left_anti").select("doc_id", F.col("root").alias("place")).union(
        classes.join(parts, ["root", "level"]).select("doc_id", F.explode(meets)))


def _by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """A semi or anti join with distinct ids that leaves the texts where they
    are, unless there are too many ids to broadcast."""
    ids = stored(ids)
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids.hint("shuffle_hash"), "doc_id", how)


def link_near_copies(docs: DataFrame, size: int = 5, percent: int = 80,
                     block: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    id that links lead to. NULL, empty and blank texts have no shingles and
    stay alone, and so do rows without an id, whose component is NULL. Extra
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = stored(docs.mapInArrow(_profile(size), "doc_id long, n_shingles long, sum_a long, sum_b long"))
    members = stored(connected_components(_meetings(docs, size, percent)).toDF("doc_id", "root"))
    places = stored(_places(members, profile, percent, block).groupBy("doc_id").agg(
        F.collect_list("place").alias("places")))
    links = (_by_id(docs, places.select("doc_id"), "left_semi").join(places.hint("shuffle_hash"), "doc_id")
             .select("doc_id", "text", F.explode("places").alias("place")).repartition("place")
             .sortWithinPartitions("place").mapInArrow(_link(size, percent), "a long, b long"))
    linked = connected_components(links).toDF("doc_id", "component")
    # Equal sets are one class, which has the component that any of its documents has.
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = (profile.where("doc_id is not null and n_shingles > 0").join(linked, "doc_id", "left")
               .groupBy(*same).agg(F.min(F.least("component", "doc_id")).alias("component")))
    # A class's smallest id may be one that was in no comparison; it counts for all linked classes.
    named = (profile.join(linked, "doc_id").join(classes.withColumnRenamed("component", "least"), same)
             .groupBy("component").agg(F.min("least").alias("least")))
    classes = (profile.join(linked, "doc_id").groupBy(*same).agg(F.min("component").alias("component"))
               .join(named, "component").select(*same, F.col("least").alias("linked"))
               .join(classes, same, "right").select(*same, F.coalesce("linked", "component").alias("component")))
    return profile.join(classes, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies of one with a smaller id.

    Of several rows with the id that stays, all stay; so do rows without an id.
    """
    gone = (link_near_copies(docs, size, percent).where("component_id != doc_id")
            .select("doc_id").distinct())
    return _by_id(docs, gone, "left_anti").select(*docs.columns)


def near_copy_groups(spark, root) -> DataFrame:
    """Groups of documents whose three-word shingles are 90 % alike."""
    return link_near_copies(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)

"""Near duplicates: all pairs of documents whose sets of five-word shingles overlap enough, without comparing all pairs.

1. Each text becomes a set of shingle hashes, in one order for all sets. Two sets that are similar enough
   share one of their first few hashes (prefix filtering), so sets are dealt to tiles by these hashes.
2. Inside a tile sets are ordered by size and compared only with those of a fitting size, first by a bitmap:
   every hash flips one bit, and the bits in which two bitmaps differ bound the overlap from above.
3. What the bitmaps connect is brought together once, with its texts, and compared exactly.

No step drops a pair that is similar enough, and none returns more links than it was given sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineops.llm import hashing
from lineops.llm.columns import settled
from lineops.llm.components import components, reduce_links

SHINGLE = 5
#: Similarity from which two documents are linked, in percent.
PERCENT = 75
#: A tile with more sets is cut into blocks, and each pair of blocks becomes a tile.
BLOCK = 2000
COMMON_SLOTS = 1 << 22


def shingle_sets(offsets: np.ndarray, data: np.ndarray, common: np.ndarray | None = None) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text of a slice; a text of fewer words is one shingle.

    Letters A to Z count as lower case. Hashes whose slot is marked in ``common`` sort after all others.
    """
    start, end, text = hashing.words(offsets, data)
    word = hashing.hashes(data, start, end, lower=True)
    gram, first = hashing.ngrams(word, text, SHINGLE)
    value = gram >> np.uint64(1)
    if common is not None:
        value |= common[value & np.uint64(COMMON_SLOTS - 1)].astype(np.uint64) << np.uint64(63)
    texts = np.arange(len(offsets))
    bounds = np.searchsorted(text[first], texts)
    words = np.searchsorted(text, texts)
    sets = []
    for i in range(len(offsets) - 1):
        if 0 < words[i + 1] - words[i] < SHINGLE:
            few = word[words[i]:words[i + 1]]
            sets.append(hashing.ngrams(few, np.zeros(len(few)), len(few))[0] + np.uint64(len(few)) >> np.uint64(1))
        else:
            sets.append(hashing.distinct(value[bounds[i]:bounds[i + 1]]))
    return sets


def bitmap(values: np.ndarray) -> np.ndarray:
    """One bit per slot, set where an odd number of values fall; about as many slots as values, a power of two."""
    slots = 1 << max(6, (len(values) - 1).bit_length())
    odd = np.bincount((values & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


def common_shingles(docs: DataFrame, sample: int = 4000, least: int = 3) -> np.ndarray:
    """Marks the slots of shingles that ``least`` or more of about ``sample`` documents have.

    They go last in the order of shingles, so passages that very many documents share make no large tiles.
    This changes how fast links are found, not which.
    """
    def counted(batches):
        for batch in batches:
            sets = [s for _, o, d in hashing.slices(batch.column(0)) for s in shingle_sets(o, d)]
            slot, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]) & np.uint64(COMMON_SLOTS - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64)), pa.array(n.astype(np.int64))], ["slot", "n"])

    texts = docs.select("text").sample(min(1.0, sample / max(1, docs.count())), seed=5)
    slots = texts.mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    table = np.zeros(COMMON_SLOTS, bool)
    table[[r.slot for r in slots.select("slot").collect()]] = True
    return table


def _signed(batches: Iterator[pa.RecordBatch], common) -> Iterator[tuple[pa.Array, list[int], list[np.ndarray], list[bool]]]:
    """Ids, numbers and shingle sets of a few texts at a time, and whether a set is the first of its kind in this task."""
    seen = set()
    for batch in batches:
        for row, offsets, data in hashing.slices(batch.column(1)):
            sets = shingle_sets(offsets, data, common.value)
            keys = [int(np.bitwise_xor.reduce(hashing.mixed(s))) + len(s) & (1 << 64) - 1 for s in sets]
            new = [len(s) > 0 and k not in seen and not seen.add(k) for s, k in zip(sets, keys)]
            yield batch.column(0).slice(row, len(sets)), np.array(keys, np.uint64).view(np.int64), sets, new


def _signatures(common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for ids, keys, sets, new in _signed(batches, common):
            bits = [bitmap(s).tobytes() if n else None for s, n in zip(sets, new)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys), pa.array([len(s) for s in sets], pa.int64()), pa.array(bits, pa.binary())],
                                             ["doc_id", "set_id", "n_shingles", "bits"])
    return run


def _first_hashes(common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The hashes of which two similar sets share one, for each different set of a task."""
    def run(batches):
        for _, keys, sets, new in _signed(batches, common):
            first = [s[:len(s) - -(-len(s) * PERCENT // 100) + 1] if n else s[:0] for s, n in zip(sets, new)]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys, [len(f) for f in first])), pa.array(np.concatenate(first).view(np.int64))],
                                             ["set_id", "hash"])
    return run


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Regroups batches that are sorted by their first column so that no tile is cut; also gives the bounds of the tiles."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        key = table.column(0).to_numpy()
        cuts = (np.flatnonzero(key[1:] != key[:-1]) + 1).tolist()
        if cuts:
            yield table.slice(0, cuts[-1]), [0, *cuts]
            table = table.slice(cuts[-1])
        held = table
    if held is not None:
        yield held, [0, len(held)]


class Bitmaps:
    """The bitmaps of a tile whose rows are in ascending order of size, so that equal widths lie together."""

    def __init__(self, size: np.ndarray, bits: list[np.ndarray]):
        self.size, self.width = size, np.array([len(b) for b in bits])
        self.stacks = {}
        for w in np.unique(self.width).tolist():
            lo, hi = np.searchsorted(self.width, [w, w + 1])
            stack = np.stack(bits[lo:hi])
            # A row of half the width is compared with these folded in two.
            self.stacks[w] = int(lo), int(hi), stack, np.bitwise_xor(stack[:, :w // 2], stack[:, w // 2:])

    def fitting(self, i: int) -> np.ndarray:
        """The later rows that can be similar enough to row ``i``, by their sizes and by the bits that differ."""
        last = int(np.searchsorted(self.size, self.size[i] * 100 // PERCENT, "right"))
        w, found = int(self.width[i]), []
        start, _, stack, _ = self.stacks[w]
        mine = stack[i - start]
        for wide in (w, 2 * w):
            if wide in self.stacks:
                lo, hi, stack, folded = self.stacks[wide]
                a, b = max(lo, i + 1), min(hi, last)
                if a < b:
                    theirs = (stack if wide == w else folded)[a - lo:b - lo]
                    differ = np.bitwise_count(theirs ^ mine).sum(axis=1, dtype=np.int64)
                    both = self.size[i] + self.size[a:b]
                    most = (both - differ) // 2
                    found.append(a + np.flatnonzero(100 * most >= PERCENT * (both - most)))
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def linked_in_tile(size: np.ndarray, bits: list[np.ndarray], sets: list[np.ndarray] | None = None) -> np.ndarray:
    """The first row that each row is connected to: by the bitmaps' bound alone, or by exact overlap if ``sets`` are given.

    Rows are in ascending order of ``size``. Rows that are connected already are not compared exactly again.
    """
    root, maps = np.arange(len(size)), Bitmaps(size, bits)
    for i in range(len(size) - 1):
        others = maps.fitting(i)
        others = others[root[others] != root[i]]
        if sets is not None and len(others):
            pool = np.concatenate([sets[j] for j in others])
            at = np.minimum(np.searchsorted(sets[i], pool), len(sets[i]) - 1)
            shared = np.add.reduceat((sets[i][at] == pool).astype(np.int64), np.cumsum([0, *(len(sets[j]) for j in others[:-1])]))
            others = others[100 * shared >= PERCENT * (size[i] + size[others] - shared)]
        if len(others):
            joined = np.unique(root[np.append(others, i)])
            root[np.isin(root, joined)] = joined[0]
    return root


def _tile_links(exact: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links inside tiles of ``(tile, set_id, n_shingles, bitmap or text)``, sorted by tile and size."""
    def run(batches):
        for table, bounds in whole_tiles(batches):
            ids, size, sets = table.column(1).to_numpy(), table.column(2).to_numpy(), None
            if exact:
                sets = [s for _, o, d in hashing.slices(table.column(3)) for s in shingle_sets(o, d)]
            bits = [np.frombuffer(bitmap(s) if exact else s.as_py(), np.uint64) for s in sets or table.column(3)]
            a, b = [], []
            for lo, hi in zip(bounds, bounds[1:]):
                root = linked_in_tile(size[lo:hi], bits[lo:hi], sets and sets[lo:hi])
                joined = np.flatnonzero(root != np.arange(hi - lo))
                a.append(ids[lo + joined])
                b.append(ids[lo + root[joined]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
    return run


def links_in_tiles(rows: DataFrame, exact: bool, block: int = BLOCK) -> DataFrame:
    """``a, b`` links that connect what is similar in each tile of ``rows(tile, set_id, n_shingles, content)``.

    A tile of more than ``block`` sets is cut into bands of sizes, each band a third wider than the one below,
    so that a set can only be similar to sets of its own band and the next ones. Each band meets the one below
    in a tile of its own. If that still has more than ``block`` sets, it is cut by hash into blocks, and each
    pair of blocks becomes a tile. So no task holds more than some ``2 * block`` sets at once.
    """
    find = _tile_links(exact)
    band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100 / PERCENT)) + 1e-9).cast("int")
    large = (rows.groupBy("tile", band.alias("band")).agg(F.count("*").alias("n")).groupBy("tile")
             .agg(F.map_from_entries(F.collect_list(F.struct("band", "n"))).alias("bands"), F.sum("n").alias("n"))
             .where(F.col("n") > block).drop("n"))
    in_band = lambda b: F.coalesce(F.try_element_at("bands", b), F.lit(0))
    mine, other, cell = F.pmod(F.hash("set_id"), F.col("blocks")), F.col("other"), F.col("cell")
    cut = (rows.join(large, "tile", "left")
           .withColumn("cell", F.explode(F.when(F.col("bands").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.array(band, band + 1))))
           .where(cell.isNull() | (in_band(cell) > 0))
           .withColumn("blocks", F.when(cell.isNull(), 1).otherwise(F.ceil((in_band(cell) + in_band(cell - 1)) / block)).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select(F.when(cell.isNull(), F.col("tile")).otherwise(
               F.xxhash64("tile", "cell", F.least(mine, other), F.greatest(mine, other))).alias("tile"), "set_id", "n_shingles", "content"))
    return (cut.repartition("tile").sortWithinPartitions("tile", "n_shingles", "set_id")
            .mapInArrow(lambda batches: reduce_links(find(batches)), "a long, b long"))


def near_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked when their shingle sets have a Jaccard similarity of 0.75 or more; the component is
    the smallest ``doc_id`` reachable by links. Null, empty and blank texts have no shingles and stand alone.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = settled(docs.select("doc_id", "text").mapInArrow(
        _signatures(common), f"doc_id {id_type}, set_id long, n_shingles long, bits binary"))

    # Tiles with the same members are one: copies share most of their first hashes. Sets without company need none.
    # Hashing the texts again costs less than keeping these hashes, which take as much room as the texts.
    dealt = docs.select("doc_id", "text").mapInArrow(_first_hashes(common), "set_id long, hash long")
    same = Window.partitionBy("hash")
    company = dealt.select(
        "set_id", F.min("set_id").over(same).alias("lowest"), F.max("set_id").over(same).alias("highest"),
        F.bit_xor(F.xxhash64("set_id")).over(same).alias("odd"),
        F.sum(F.shiftright(F.xxhash64("set_id"), 24)).over(same).alias("sum")).where("lowest < highest")
    members = company.select(F.xxhash64("lowest", "highest", "odd", "sum").alias("tile"), "set_id").distinct()
    sets = signed.where("bits IS NOT NULL").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("content"))
    candidates = components(links_in_tiles(members.join(sets, "set_id"), exact=False, block=block))

    one_each = signed.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    wanted = candidates.join(one_each, F.col("id") == F.col("set_id")).select("doc_id", "set_id", "n_shingles", F.col("component").alias("tile"))
    texts = docs.select(F.col("doc_id").alias("of"), F.col("text").alias("content"))
    with_text = wanted.join(texts, F.col("doc_id").eqNullSafe(F.col("of"))).select("tile", "set_id", "n_shingles", "content")
    groups = components(links_in_tiles(with_text, exact=True, block=block))

    named = signed.select("doc_id", "set_id", "n_shingles").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("group"))
    smallest = named.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))

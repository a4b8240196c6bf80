"""SimHash near duplicates: documents whose 64-bit fingerprints differ in at most two bits, by pigeonring filtering.

A fingerprint is a ring of eight segments of one byte. If two differ in at most 2 bits, then from some segment
on, every chain of ``n`` consecutive segments differs in at most ``n * 2 / 8`` bits. So the chain's first three
segments are equal, and the next four differ in one bit at most, so one half of those four is equal too. Fingerprints
meet in tiles by these 40 equal bits, once per start of the chain and half. No tile can hold more than the 2**24
different fingerprints that the other 24 bits allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.llm import hashing
from lineops.llm.columns import settled
from lineops.llm.components import components, reduce_links
from lineops.llm.near import whole_tiles

SHINGLE = 3
SEED = 42
#: Segments of the ring, and bits in which linked fingerprints may differ.
SEGMENTS, DIFFER = 8, 2
#: The fourth to seventh segment of a chain, which differ in one bit at most, as two halves.
HALVES = 0xFFFF << 24, 0xFFFF << 8
#: Shingles that are hashed in one go.
SPAN = 1 << 14
#: Tiles of up to so many fingerprints are compared pair by pair.
SMALL = 64


def text_fingerprints(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The fingerprint of each text of a slice: a bit is set if more than half of the shingles' hashes have it."""
    start, end, text = hashing.words(offsets, data)
    word = np.searchsorted(text, np.arange(len(offsets)))
    many = np.diff(word)
    many = np.where(many > 0, np.maximum(many - SHINGLE + 1, 1), 0)
    of = np.repeat(np.arange(len(many)), many)
    first = word[of] + np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)
    last = np.minimum(first + SHINGLE, word[of + 1]) - 1
    lower, digest = hashing.lowered(data), xxhash.xxh64_intdigest
    votes = np.zeros((len(many), 64), np.int64)
    for a in range(0, len(of), SPAN):
        f, t, part = first[a:a + SPAN], last[a:a + SPAN], of[a:a + SPAN]
        s, e = start[f[0]:t[-1] + 1], end[f[0]:t[-1] + 1]
        joined = b" ".join([lower[x:y] for x, y in zip(s.tolist(), e.tolist())])
        to = np.cumsum(e - s + 1) - 1
        pieces = zip((to - (e - s))[f - f[0]].tolist(), to[t - f[0]].tolist())
        value = np.array([digest(joined[x:y], SEED) for x, y in pieces], "<u8")
        bits = np.unpackbits(value.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        new = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        votes[part[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * votes > many[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offsets, data in hashing.slices(batch.column(1)):
            found = text_fingerprints(offsets, data)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found)), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _tiles(fingerprint: str) -> Column:
    """The tiles of a fingerprint: start of the chain and half in the upper bits, the 40 equal bits below."""
    tiles = []
    for k in range(SEGMENTS):
        f, turn = F.col(fingerprint), 8 * k
        ring = F.shiftleft(f, turn).bitwiseOR(F.shiftrightunsigned(f, 64 - turn)) if turn else f
        upper = F.shiftleft(F.shiftrightunsigned(ring, 40), 16)
        for half, value in enumerate((F.shiftrightunsigned(ring, 24), F.shiftrightunsigned(ring, 8))):
            tiles.append(upper.bitwiseOR(value.bitwiseAND(F.lit(0xFFFF))).bitwiseOR(F.lit((2 * k + half) << 40)))
    return F.array(*tiles)


def linked_pairs(tile: np.ndarray, ring: np.ndarray, window: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints in one tile that differ in at most two bits, as arrays of pairs.

    ``ring`` is turned so that the chain starts at the highest bit; ``window`` marks ``bits`` neighbouring bits in
    which at most one difference is allowed. One half of that window must be equal, so large tiles are split by
    each half in turn, until few enough fingerprints are left or the window has 4 bits.
    """
    order = np.argsort(tile, kind="stable")
    ranked = tile[order]
    new = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)])
    size = np.repeat(np.diff(np.append(new, len(ranked))), np.diff(np.append(new, len(ranked))))
    large = (size > SMALL) & (bits > 4)
    if large.any():
        rows = order[large]
        number = np.cumsum(np.append(True, tile[rows][1:] != tile[rows][:-1])).astype(np.uint64)
        lowest = window[rows] & (~window[rows] + np.uint64(1))
        half = lowest * np.uint64((1 << bits // 2) - 1)
        for equal in (half, window[rows] ^ half):
            _, part = np.unique(np.stack([number, ring[rows] & equal]), axis=1, return_inverse=True)
            for a, b in linked_pairs(part.ravel(), ring[rows], window[rows] ^ equal, bits // 2):
                yield rows[a], rows[b]
    left = np.flatnonzero((size > 1) & ~large)
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(ranked)]
        left = left[ranked[left] == ranked[left + step]]
        a, b = order[left], order[left + step]
        differ = ring[a] ^ ring[b]
        # The chain's budgets come first, then the whole fingerprint.
        for segments in range(SEGMENTS // DIFFER, SEGMENTS + 1, SEGMENTS // DIFFER - 1):
            fits = np.bitwise_count(differ >> np.uint64(64 - 8 * segments)) <= segments * DIFFER // SEGMENTS
            a, b, differ = a[fits], b[fits], differ[fits]
        fits = np.bitwise_count(differ) <= DIFFER
        yield a[fits], b[fits]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each tile of ``tile, fingerprint``, sorted by tile."""
    for table, _ in whole_tiles(batches):
        tile, value = table.column(0).to_numpy(), table.column(1).to_numpy()
        turn = (8 * (tile >> 41)).astype(np.uint64)
        own = value.view(np.uint64)
        ring = own << turn | own >> (np.uint64(64) - turn) % np.uint64(64)
        window = np.where(tile >> 40 & 1, np.uint64(HALVES[0]), np.uint64(HALVES[1]))
        for a, b in linked_pairs(tile, ring, window, 16):
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(value[a]), pa.array(value[b])], ["a", "b"])


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """``a, b`` links that connect all different ``fingerprint`` values of at most two differing bits."""
    dealt = fingerprints.select("fingerprint").distinct().select(F.explode(_tiles("fingerprint")).alias("tile"), "fingerprint")
    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        lambda batches: reduce_links(_links(batches)), "a long, b long")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Words are runs of non-blanks, letters A to Z count as lower case, and the hashes are those of all runs of three
    words, repeats included; a text of one or two words is hashed as a whole. Null, empty and blank texts have
    fingerprint zero, which is linked like any other. The component is the smallest ``doc_id`` reachable by links,
    null only if no document of the group has one. Copies of a text share a fingerprint and are compared once.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = settled(docs.select("doc_id", "text").mapInArrow(_fingerprinted, f"doc_id {id_type}, fingerprint long"))
    groups = components(fingerprint_links(signed)).withColumnRenamed("id", "fingerprint")
    first = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint", "left")
    first = first.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(smallest, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhash(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups among all documents."""
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))

"""Encoding and decoding with a word-based BPE vocabulary: whole words from a lexicon, others merged exactly."""

from __future__ import annotations

import heapq
import json
import os
import struct
import tempfile
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.llm.lexicon import Lexicon, build

#: What Unicode calls white space; Python's own notion adds the four separators U+001C to U+001F.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEPARATORS = "\x1c\x1d\x1e\x1f"
CHUNK = regex.compile(f"[^{WHITE}]+")
WORD_END = "</w>"
#: Words, and word pieces, that a task remembers; the first ones are mostly the frequent ones.
REMEMBERED = 1 << 18
#: Pieces up to this length are merged by looking at all pairs again each time, longer ones with a queue.
SHORT = 32


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 characters for themselves, others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """The encoder of a tokenizer file whose words are lower-cased, split by a pattern and marked at their end."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split.replace(r"\s", WHITE))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = dict(zip(vocabulary.values(), vocabulary)) | {i: t for t, i in self.special.items()}
        letters = byte_letters()
        self.inner = [vocabulary[c] for c in letters]
        self.last = [vocabulary[c + WORD_END] for c in letters]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])}

    def merged(self, piece: bytes) -> list[int]:
        """The ids of one piece: the pair of lowest rank is merged first, the leftmost of equals, until none is left."""
        ids = [self.inner[b] for b in piece[:-1]] + [self.last[piece[-1]]]
        if len(ids) <= SHORT:
            get, none = self.merges.get, (len(self.merges), -1)
            while len(ids) > 1:
                found = [get(pair, none) for pair in zip(ids, ids[1:])]
                best = min(found)
                if best is none:
                    break
                left = found.index(best)
                ids[left:left + 2] = best[1:]
            return ids
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (found := self.merges.get((ids[left], ids[right]))):
                heapq.heappush(queue, (found[0], left, ids[left], ids[right], found[1]))

        for k in range(len(ids) - 1):
            offer(k, k + 1)
        while queue:
            _, left, a, b, new = heapq.heappop(queue)
            right = after[left]
            if ids[left] != a or right < 0 or ids[right] != b:
                continue  # one of the two has been merged since
            ids[left], ids[right] = new, -1
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [i for i in ids if i >= 0]

    def whole_words(self) -> list[bytes]:
        """The words that the vocabulary holds in one piece, in ascending order."""
        byte = {c: b for b, c in enumerate(byte_letters())}
        ending = (t.removesuffix(WORD_END) for i, t in self.pieces.items() if t.endswith(WORD_END) and self.special.get(t) != i)
        return sorted({bytes(map(byte.__getitem__, word)) for word in ending if word})

    def parts(self, text: str) -> list[str]:
        """The pieces of a text without white space or special tokens; each is merged by itself."""
        # Lower-casing goes letter by letter, so a capital sigma never takes its final form.
        return self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


class Encoder:
    """Encodes whole texts, looking words up in what it remembers, then their pieces in the lexicon, then merging them."""

    def __init__(self, bpe: WordBpe, lexicon: Lexicon | None = None):
        self.bpe, self.lexicon, self.words, self.pieces = bpe, lexicon, {}, {}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, bpe.special)) + ")") if bpe.special else None

    def _piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass")
        ids = self.lexicon.get(data) if self.lexicon else None
        ids = self.bpe.merged(data) if ids is None else ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.pieces) < REMEMBERED:
            self.pieces[piece] = found
        return found

    def _word(self, word: str) -> bytes:
        pieces = self.pieces
        found = b"".join([pieces.get(p) or self._piece(p) for p in self.bpe.parts(word)])
        if len(self.words) < REMEMBERED:
            self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.bpe.special):
            parts = self.at_special.split(text)
            return b"".join(self.bpe.special[p].to_bytes(4, "little") if p in self.bpe.special else self._plain(p) for p in parts)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        words = CHUNK.findall(text) if any(s in text for s in SEPARATORS) else text.split()
        seen, word = self.words, self._word
        return b"".join([seen.get(w) or word(w) for w in words])

    def decode(self, ids: bytes) -> str:
        """The pieces of ``encode``'s result with blanks between them, as this vocabulary has no other decoder."""
        return " ".join(map(self.bpe.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def share_lexicon(spark: SparkSession, bpe: WordBpe) -> str:
    """Compiles the vocabulary's whole words and hands the file to all executors; returns its name for ``SparkFiles``."""
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    with os.fdopen(handle, "wb") as f:
        f.write(build((p, bpe.merged(p)) for p in bpe.whole_words()))
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _encoded(bpe, lexicon: str, decode: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        # Made anew for each task, so that an idle worker does not hold on to what it remembers.
        encoder = Encoder(bpe.value, Lexicon(SparkFiles.get(lexicon)))
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                texts = [encoder.decode(i) if decode else None for i in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "decoded"])
    return run


def encode(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every document, from the whole of its text.

    ``tokenizer`` is the path of the vocabulary file on the driver. ``ids`` holds little-endian unsigned
    32-bit integers; ``decoded`` is null unless asked for. A null text has no tokens, like an empty one.
    """
    spark, bpe = docs.sparkSession, WordBpe(tokenizer)
    lexicon = share_lexicon(spark, bpe)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        _encoded(spark.sparkContext.broadcast(bpe), lexicon, decode), f"doc_id {id_type}, ids binary, decoded string")
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


def vocabulary_file(folder: str | None = None) -> str:
    """The word BPE vocabulary in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text decoded from these."""
    rows = encode(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_file(), decode=True)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

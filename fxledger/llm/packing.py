"""Packing of tokenised documents into training sequences of fixed length.

The plan is made from the histogram of lengths, never from the documents:
best-fit-decreasing places all documents of one length at once into the
fullest sequences that still have room.  A histogram has at most as many
entries as a sequence has tokens, so planning takes the same time for any
corpus.  The plan says which ranks within a length go to which sequences; each
document finds its slot by its rank among the documents of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.shared import saved
from fxledger.llm.words import split_words

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
# Distinct words whose tokens a worker remembers; when there are more, it starts anew.
REMEMBERED_WORDS = 2_000_000
# Words handed to the tokenizer as one text.
WORDS_AT_ONCE = 1000


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that ignore case, drop white space and part letters from
    punctuation, the ids of a text are the ids of its words in order.  A text
    with a special token in it is encoded whole, since those do heed case.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)                           # known words in order
        self.begins, self.sizes = (np.zeros(0, dtype=np.int64) for _ in "12")  # and where their tokens are
        self.tokens = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found, sizes = [self.tokens], []
        for at in range(0, len(texts), WORDS_AT_ONCE):
            own = texts[at:at + WORDS_AT_ONCE]
            encoded = self.tokenizer.encode(" ".join(own), add_special_tokens=False)
            places = np.fromiter((a for a, _ in encoded.offsets), dtype=np.int64, count=len(encoded.ids))
            after = np.cumsum([len(t) + 1 for t in own])
            sizes.append(np.bincount(np.searchsorted(after, places, side="right"), minlength=len(own)))
            found.append(np.array(encoded.ids, dtype=np.uint32))
        sizes = np.concatenate(sizes)
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, len(self.tokens) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.tokens = np.concatenate(found)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(row, ids) of each text."""
        marked = np.zeros(len(texts), dtype=bool)
        for token in self.special:
            marked |= pc.match_substring(texts, token, ignore_case=True).fill_null(False).to_numpy(zero_copy_only=False)
        for words in split_words(texts, lower=True, cut_marks=True):
            if len(self.hashes) > REMEMBERED_WORDS:
                self._forget()
            distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(self.hashes, distinct), max(len(self.hashes) - 1, 0))
            new = self.hashes[at] != distinct if len(self.hashes) else np.ones(len(distinct), dtype=bool)
            if new.any():
                data = words.data.tobytes()
                spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
                self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, distinct)[which]
            n = self.sizes[at]
            ends = np.concatenate(([0], np.cumsum(n)))
            tokens = self.tokens[np.repeat(self.begins[at] - ends[:-1], n) + np.arange(ends[-1])]
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:]), words.first):
                if marked[i]:
                    yield i, np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
                else:
                    yield i, tokens[ends[a]:ends[b]]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which later tasks find with its words known."""
    return WordEncoder(tokenizer_file)


def _piece_batches(tokenizer_file: str, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        encoder = word_encoder(tokenizer_file)
        seen: dict[int, int] = defaultdict(int)
        for whole in batches:
            for first in range(0, whole.num_rows, 1024):
                batch = whole.slice(first, 1024)
                docs, rows = batch.column(0).to_pylist(), []
                for i, tokens in encoder.encode(batch.column(1)):
                    tokens = np.append(tokens, np.uint32(END_TOKEN)).astype("<u4")
                    for piece, start in enumerate(range(0, len(tokens), SEQUENCE_TOKENS)):
                        own = tokens[start:start + SEQUENCE_TOKENS]
                        rows.append((docs[i], piece, start, len(own), zlib.crc32(own.tobytes()),
                                     part, seen[len(own)], own.astype(np.int32) if keep_ids else None))
                        seen[len(own)] += 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(),
                         pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["id", "piece", "start", "length", "ids_crc32", "part", "rank", "ids"])
    return run


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing over counts.

    Returns rows (length, first rank, items per sequence, first sequence,
    offset), sorted by length and rank: from that rank on, documents of the
    length fill sequence after sequence with so many items each, from that
    offset on.
    """
    rows = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    sizes: list[int] = []                                       # keys of `room` in order
    sequences = 0

    def put_back(free: int, first: int, n: int) -> None:
        if free and n:
            if not room[free]:
                insort(sizes, free)
            room[free].append((first, n))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, n = room[free].pop()
                if not room[free]:
                    sizes.pop(at)
            else:
                free, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = free // length
            full = min(n, left // each)
            if full:
                rows.append((length, rank, each, first, capacity - free))
                put_back(free - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < n:
                rows.append((length, rank, left, first + full, capacity - free))
                put_back(free - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            put_back(free, first + full, n - full)
    return sorted(rows)


def _slot_batches(plan: np.ndarray):
    """Look each document's rank up among the planned slots of its length."""
    # One ascending key for (length, rank): ranks stay far below 2^48.
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = plan[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            turn = rank - slot[:, 1]
            sequence, offset = slot[:, 3] + turn // slot[:, 2], slot[:, 4] + turn % slot[:, 2] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, keep_ids: bool = True, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Slots of all documents in sequences of at most 4096 tokens.

    Returns one row per piece: id, piece, start, length, ids_crc32, sequence_id
    and offset, with the token ids themselves when `keep_ids` is set.  Every
    document ends with token 1; only documents longer than a sequence are cut.
    A NULL or empty text is that one token.  Repeated rows are packed each;
    an empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = docs.mapInArrow(_piece_batches(tokenizer_file, keep_ids),
                             "id long, piece int, start long, length long, ids_crc32 long, part int, rank long, "
                             "ids array<int>")
    pieces = saved(pieces if keep_ids else pieces.drop("ids"))
    # Ranks were counted within each part; parts of one length follow one another.
    counts = saved(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(plan_sequences(histogram), dtype=np.int64).reshape(-1, 5)
    ranked = (pieces.join(counts.select("length", "part", before.alias("before")), ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    columns = [c for c in ("id", "piece", "start", "length", "ids_crc32", "ids") if c in pieces.columns]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return (ranked.select(*columns, "rank").mapInArrow(_slot_batches(plan), f"{schema}, sequence_id long, offset long")
            .withColumnRenamed("id", id_column))

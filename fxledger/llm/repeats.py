"""Removal of passages that repeat across documents.

A window is 50 consecutive words.  A word goes when a window that covers it
also starts in a document with a smaller id, so the first document keeps the
passage.  Windows that may repeat are found with fixed-block anchors:

1. Each document is cut into non-overlapping blocks of ten words, and every
   rolling ten-word window probes the index of all documents' blocks.  A
   repeated window of 50 words holds four whole blocks of the other document,
   so it is enough to index and probe the block with the smallest hash of any
   four in a row; two equal passages agree on which one that is.
2. Only around hits are the 50-word windows themselves hashed and compared,
   which extends each hit to the exact ends of the repeat.

Hashes travel packed, one row for each bucket of hashes and slice of text, and
a window repeated inside a slice leaves it once.  A passage that a third of
all documents share so adds a few rows a slice, not a row a document.  Words
are compared by 64-bit hashes of their windows: among N windows of a corpus, a
window without a copy is taken for one with probability N / 2^64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.words import split_words, window_hashes, within_text

WINDOW_WORDS = 50
BLOCK_WORDS = 10
# Whole blocks inside any window, wherever it starts.
BLOCKS_INSIDE = (WINDOW_WORDS - BLOCK_WORDS + 1) // BLOCK_WORDS

_PACKED = "bucket int, step int, hashes binary, docs binary, places binary"
_PLACES = "id long, places binary"


def _pack(values: np.ndarray) -> bytes:
    """Bytes of an array, all first bytes before all second ones, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed_rows(step: int, buckets: int, keys, hashes, docs, places) -> Iterator[tuple]:
    """One row for each bucket that the keys fall in."""
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in range(buckets):
        mine = order[cuts[b]:cuts[b + 1]]
        if len(mine):
            yield b, step, _pack(hashes[mine]), _pack(docs[mine]), _pack(places[mine].astype(np.uint32))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["bucket", "step", "hashes", "docs", "places"])


def anchors(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, word position, hash) of the windows of ten words that serve as anchors."""
    span = BLOCK_WORDS * BLOCKS_INSIDE
    values = window_hashes(hashes, BLOCK_WORDS)
    _, starts = within_text(bounds, span)
    if not len(starts):
        return starts, starts, values[:0]
    lowest = np.minimum.reduce([values[starts + k * BLOCK_WORDS] for k in range(BLOCKS_INSIDE)])
    chosen = np.zeros(len(values), dtype=bool)
    for k in range(BLOCKS_INSIDE):
        place = starts + k * BLOCK_WORDS
        chosen[place[values[place] == lowest]] = True
    place = np.flatnonzero(chosen)
    return np.searchsorted(bounds, place, side="right") - 1, place, values[place]


def _anchor_batches(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in split_words(batch.column(1)):
                text, place, values = anchors(words.hashes, words.bounds)
                place = place - words.bounds[text]
                docs = ids[words.first + text]
                block = place % BLOCK_WORDS == 0
                # Within a bucket 32 bits will do: a false hit only has more windows compared.
                short = values.astype(np.uint32)
                rows = [*_packed_rows(0, buckets, values[block], short[block], docs[block], place[block]),
                        *_packed_rows(1, buckets, values, short, docs, place)]
                if rows:
                    yield _batch(rows)
    return run


def _by_doc(docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """A row for each document with its places."""
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order]
    cuts = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[cuts]), pa.array([x.tobytes() for x in np.split(places, cuts[1:])] if len(cuts) else [],
                                        pa.binary())], names=["id", "places"])


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places whose anchor is a block of another document.  Rows come sorted, blocks before probes."""
    bucket, blocks, index = None, [], None
    for batch in batches:
        for b, step, *packed in zip(*(c.to_pylist() for c in batch.columns)):
            if b != bucket:
                bucket, blocks, index = b, [], None
            hashes, docs = _unpack(packed[0], np.uint32), _unpack(packed[1], np.int64)
            if step == 0:
                blocks.append((hashes, docs))
                continue
            if index is None:
                if not blocks:
                    continue
                known, owner = (np.concatenate(x) for x in zip(*blocks))
                order = np.lexsort((owner, known))
                known, owner = known[order], owner[order]
                first = np.flatnonzero(np.diff(known, prepend=~known[:1]))
                last = np.append(first[1:], len(known)) - 1
                index = known[first], owner[first], owner[last]
            at = np.minimum(np.searchsorted(index[0], hashes), len(index[0]) - 1)
            hit = (index[0][at] == hashes) & ((index[1][at] != docs) | (index[2][at] != docs))
            if hit.any():
                yield _by_doc(docs[hit], _unpack(packed[2], np.uint32)[hit])


def _lowest_inside(blocks: np.ndarray) -> np.ndarray:
    """Smallest hash of ten words inside each window of 50.

    Equal windows have it in common, and so do most neighbouring ones, which
    therefore travel together.
    """
    span, width = WINDOW_WORDS - BLOCK_WORDS + 1, 1
    while 2 * width <= span:
        blocks = np.minimum(blocks[:-width], blocks[width:])
        width *= 2
    return np.minimum(blocks[:len(blocks) - span + width], blocks[span - width:])


def _window_batches(buckets: int):
    """Windows of 50 words that hold an anchor hit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hits = batch.column(0).to_numpy(), batch.column(2)
            for words in split_words(batch.column(1)):
                text, start = within_text(words.bounds, WINDOW_WORDS)
                # How many hits lie before each word tells whether a window holds one.
                before = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                for i, first in enumerate(words.bounds[:-1]):
                    for places in hits[words.first + i].as_py():
                        before[first + 1 + np.frombuffer(places, np.uint32).astype(np.int64)] = 1
                before = np.cumsum(before)
                near = before[start + WINDOW_WORDS - BLOCK_WORDS + 1] > before[start]
                text, start = text[near], start[near]
                values = window_hashes(words.hashes, WINDOW_WORDS)[start]
                keys = _lowest_inside(window_hashes(words.hashes, BLOCK_WORDS))[start]
                docs, place = ids[words.first + text], start - words.bounds[text]
                order = np.lexsort((docs, values))
                new = np.diff(values[order], prepend=~values[order[:1]]) != 0
                lowest = np.empty(len(order), dtype=np.int64)
                lowest[order] = docs[order][new][np.cumsum(new) - 1]
                # A copy of a smaller document of the same slice is settled here (step 1).  The
                # first document's own places of the window wait for the other slices.
                rows = []
                for step, some in ((0, docs == lowest), (1, docs > lowest)):
                    rows += _packed_rows(step, buckets, keys[some], values[some], docs[some], place[some])
                if rows:
                    yield _batch(rows)
    return run


def _find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of windows that a document with a smaller id holds too."""
    bucket, waiting = None, []

    def settle() -> Iterator[pa.RecordBatch]:
        if waiting:
            values, docs, places = (np.concatenate(x) for x in zip(*waiting))
            order = np.lexsort((docs, values))
            values, docs, places = values[order], docs[order], places[order]
            new = np.diff(values, prepend=~values[:1]) != 0
            copy = docs > docs[new][np.cumsum(new) - 1]
            if copy.any():
                yield _by_doc(docs[copy], places[copy])

    for batch in batches:
        for b, step, *packed in zip(*(c.to_pylist() for c in batch.columns)):
            if b != bucket:
                yield from settle()
                bucket, waiting = b, []
            docs, places = _unpack(packed[1], np.int64), _unpack(packed[2], np.uint32)
            if step == 0:
                waiting.append((_unpack(packed[0], np.uint64), docs, places))
            else:
                yield _by_doc(docs, places)
    yield from settle()


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        copies = batch.column(2)
        n_words, n_removed, kept_texts, digests = [], [], [], []
        for words in split_words(batch.column(1)):
            data = words.data.tobytes()
            for i, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                keep = np.ones(last - first, dtype=bool)
                for places in copies[words.first + i].as_py() or ():
                    change = np.zeros(last - first + 1, dtype=np.int64)
                    place = np.frombuffer(places, np.uint32).astype(np.int64)
                    np.add.at(change, place, 1)
                    np.add.at(change, place + WINDOW_WORDS, -1)
                    keep &= np.cumsum(change)[:-1] == 0
                kept = np.flatnonzero(keep) + first
                text = b" ".join([data[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())])
                n_words.append(int(last - first))
                n_removed.append(int(last - first - len(kept)))
                kept_texts.append(text)
                digests.append(hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(digests), pa.array(kept_texts, pa.binary()).cast(pa.string())],
            names=["id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without the passages of 50 or more words that a document with a smaller id holds.

    Returns one row per row of `docs`: id, n_words, n_removed, kept_sha256 and
    kept_text (the words left, joined by one space).  Words are judged on the
    texts as given, not on what is left of them.  A NULL or empty text has no
    words and an empty kept_text.  Repeats inside one document stay, so equal
    rows with one id do not empty each other.  Other columns are ignored.  Ids
    must be whole numbers and not NULL.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Probes stream past the blocks, so anchors do with fewer and fuller buckets.
    anchor_buckets = max(1, buckets // 2)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def by_bucket(df: DataFrame) -> DataFrame:
        return df.repartition(buckets, "bucket").sortWithinPartitions("bucket", "step")

    def places_of(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(F.collect_list("places").alias("places"))

    hits = places_of(by_bucket(docs.mapInArrow(_anchor_batches(anchor_buckets), _PACKED)).mapInArrow(_find_anchors, _PLACES))
    windows = docs.join(hits, "id").select("id", "text", "places").mapInArrow(_window_batches(buckets), _PACKED)
    copies = places_of(by_bucket(windows).mapInArrow(_find_copies, _PLACES))
    return (docs.join(copies, "id", "left").select("id", "text", "places")
            .mapInArrow(_keep_words, "id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
            .withColumnRenamed("id", id_column))

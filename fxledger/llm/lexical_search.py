"""Ranked word search: the best documents for each of many items.

A document scores for each term of an item that it holds, more for rare terms
and for terms that fill much of it.  What a document can score is bounded by
which of the terms it holds, so documents are not scored one by one: a bitmap
over the item's terms says which ones each document has, documents with equal
bitmaps form a group, and groups are scored from the highest bound down until
the next bound is below the worst of the best documents found.

The texts are read once for each block of items, to count terms.  What is kept
of a document is its length and the item terms in it; scoring starts from that.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.llm.shared import saved
from fxledger.llm.words import split_words

# A term is a run of ASCII letters and digits and of any characters beyond ASCII.
NO_TERM = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
# Terms of items that are searched together, repeats in other items included.
BLOCK_TERMS = 1 << 20
# Documents grouped at once.
GROUPED_DOCUMENTS = 1 << 14
# Percentage of a term's damping that depends on the document's length.
LENGTH_PERCENT = 25
# Parts that the best documents of an item are first chosen in.
CHOICE_PARTS = 64


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, term, uses) of all texts; terms are 64-bit hashes."""
    for batch in batches:
        items = batch.column(0)
        for words in split_words(batch.column(1), lower=True, between=NO_TERM):
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                terms, uses = np.unique(words.hashes[a:b], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(terms), items[words.first + i].as_py())), pa.array(terms.view(np.int64)), pa.array(uses)],
                    names=["item", "term", "uses"])


def _count_batches(vocabulary: np.ndarray):
    """Length of each text and its terms out of a sorted vocabulary, as places there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), lower=True, between=NO_TERM):
                lengths = np.diff(words.bounds)
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == words.hashes)
                text = np.repeat(np.arange(len(lengths)), lengths)[known]
                both, uses = np.unique(text * len(vocabulary) + at[known], return_counts=True)
                cuts = pa.array(np.searchsorted(both, np.arange(len(lengths) + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(lengths)), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(cuts, pa.array(both % len(vocabulary), pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(uses, pa.int32()))], names=["id", "n", "terms", "uses"])
    return run


def _spread_batches(size: int):
    """Number of texts that hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["term", "n"])
    return run


class Item(NamedTuple):
    """One search: its terms as places in the vocabulary, and what each use of them is worth."""
    number: int
    terms: np.ndarray
    weights: np.ndarray


class Postings:
    """Which documents hold each term, and what the term is worth there."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, uses: np.ndarray,
                 size: int, documents: int, total: int):
        self.ids = ids
        owner = np.repeat(np.arange(len(ids)), np.diff(starts))
        damping = (100 - LENGTH_PERCENT) + LENGTH_PERCENT * lengths * documents // max(total, 1)
        worth = 1_000_000_000 * uses // (1000 * uses + 12 * damping[owner])
        order = np.argsort(terms, kind="stable")
        self.owner, self.worth = owner[order], worth[order]
        self.ends = np.cumsum(np.bincount(terms, minlength=size))
        self.starts = self.ends - np.bincount(terms, minlength=size)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.ends[term])
        return self.owner[own], self.worth[own]


def best_documents(item: Item, postings: Postings, wanted: int, worst: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the documents that can be among the best `wanted`, given a score that these must reach."""
    held = [postings.of(t) for t in item.terms]
    # Eight terms a byte: bit k of a document's mask says whether it holds term k.
    masks = np.zeros((len(postings.ids), -(-len(held) // 8)), dtype=np.uint8)
    for k, (owner, _) in enumerate(held):
        masks[owner, k // 8] |= 1 << k % 8
    some = np.flatnonzero(masks.any(axis=1))
    if not len(some):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    as_key = np.ascontiguousarray(masks[some]).view(np.dtype((np.void, masks.shape[1]))).ravel()
    distinct, group = np.unique(as_key, return_inverse=True)
    holds = np.unpackbits(distinct.view(np.uint8).reshape(len(distinct), -1), axis=1, bitorder="little", count=len(held))
    most = np.array([worth.max(initial=0) for _, worth in held]) * item.weights
    bounds = holds.astype(np.int64) @ most

    order = np.argsort(-bounds, kind="stable")
    turn = np.empty_like(order)
    turn[order] = np.arange(len(order))
    # Documents by the turn of their group, and where each group ends.
    by_turn = some[np.argsort(turn[group], kind="stable")]
    ends = np.cumsum(np.bincount(turn[group], minlength=len(order)))
    ids, scores = [np.zeros(0, dtype=np.int64)], np.zeros(0, dtype=np.int64)
    done, taken, step = 0, 0, 2 * wanted
    while done < len(order) and bounds[order[done]] >= max(worst, 1):
        # Whole groups, twice as many documents each time, but none below the line.
        last = max(int(np.searchsorted(ends, taken + step)), done) + 1
        last = min(last, int(np.searchsorted(-bounds[order], -max(worst, 1), side="right")))
        rows = np.sort(by_turn[taken:ends[last - 1]])
        total = np.zeros(len(rows), dtype=np.int64)
        for (owner, worth), weight in zip(held, item.weights):
            if len(owner):
                at = np.minimum(np.searchsorted(owner, rows), len(owner) - 1)
                total += np.where(owner[at] == rows, worth[at], 0) * weight
        ids.append(postings.ids[rows])
        scores = np.concatenate((scores, total))
        if len(scores) >= wanted:
            worst = max(worst, int(np.partition(scores, -wanted)[-wanted]))
        done, taken, step = last, ends[last - 1], 2 * step
    keep = scores >= max(worst, 1)
    return np.concatenate(ids)[keep], scores[keep]


def _search_batches(items: list[Item], size: int, documents: int, total: int, wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item.number: (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for item in items}
        for whole in batches:
            for first in range(0, whole.num_rows, GROUPED_DOCUMENTS):
                batch = whole.slice(first, GROUPED_DOCUMENTS)
                ids, lengths = (batch.column(c).to_numpy() for c in ("id", "n"))
                terms, uses = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "uses"))
                starts = batch.column("terms").offsets.to_numpy()
                postings = Postings(ids, lengths, starts, terms, uses, size, documents, total)
                for item in items:
                    held, scores = best[item.number]
                    found, more = best_documents(item, postings, wanted, scores[-1] if len(scores) == wanted else 0)
                    if len(found):
                        held, scores = np.concatenate((held, found)), np.concatenate((scores, more))
                        order = np.lexsort((held, -scores))[:wanted]
                        best[item.number] = held[order], scores[order]
        for number, (held, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), number)), pa.array(held), pa.array(scores)],
                                             names=["item", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, terms: pa.Table, wanted: int) -> DataFrame:
    """Best documents of the items in one block of (item, term, uses)."""
    number, term, uses = (terms.column(c).to_numpy() for c in ("item", "term", "uses"))
    vocabulary, place = np.unique(term.view(np.uint64), return_inverse=True)
    counted = saved(docs.mapInArrow(_count_batches(vocabulary), "id long, n long, terms array<int>, uses array<int>"))
    seen = counted.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("total")).first()
    spread = np.zeros(len(vocabulary), dtype=np.int64)
    for row in (counted.select("terms").mapInArrow(_spread_batches(len(vocabulary)), "term long, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()):
        spread[row["term"]] = row["n"]
    rarity = np.floor(1000 * np.log((2 * seen["documents"] + 2) / (2 * spread + 1))).astype(np.int64)
    order = np.lexsort((place, number))
    cuts = np.flatnonzero(np.diff(number[order])) + 1
    items = [Item(int(number[own[0]]), place[own], rarity[place[own]] * uses[own]) for own in np.split(order, cuts) if len(own)]
    return counted.mapInArrow(_search_batches(items, len(vocabulary), seen["documents"], seen["total"] or 0, wanted),
                              "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, wanted: int = 20, item_column: str = "item_id",
                   item_text: str = "text", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The highest-scoring documents for each item.

    Returns the item's id, rank (from 1), doc_id and score of up to `wanted`
    documents with a score above 0, equal scores by ascending id.  A term that
    an item repeats counts each time.  Only the case of A-Z is ignored.  A NULL
    text has no terms, finds nothing and is not found.  Items equal in id and
    text count once; of different texts with one id each gets its own ranks.
    Document rows that repeat an id are ranked each.  Empty tables give no
    rows; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    kind = items.schema[item_column].dataType
    numbered = saved(items.select(F.col(item_column).alias("item_id"), F.col(item_text).alias("text")).distinct()
                     .withColumn("item", F.monotonically_increasing_id()))
    terms = saved(numbered.select("item", "text").mapInArrow(_item_batches, "item long, term long, uses long"))
    blocks = -(-terms.count() // BLOCK_TERMS)
    found = None
    for block in range(blocks):
        own = terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            part = _search_block(docs, own, wanted)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], T.StructType([T.StructField(item_column, kind), *(
            T.StructField(n, t) for n, t in (("rank", T.IntegerType()), ("doc_id", T.LongType()), ("score", T.LongType())))]))

    def best(rows: DataFrame, *parts) -> DataFrame:
        ranks = Window.partitionBy("item", *parts).orderBy(F.desc("score"), "doc_id")
        return rows.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= wanted)

    chosen = best(best(found, F.pmod(F.xxhash64("doc_id"), F.lit(CHOICE_PARTS))).drop("rank"))
    return chosen.join(numbered.select("item", F.col("item_id").alias(item_column)), "item").select(item_column, "rank", "doc_id", "score")

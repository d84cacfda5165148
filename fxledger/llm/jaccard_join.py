"""Similarity join of texts on the Jaccard similarity of their word shingles.

Comparing every text with every other is out of the question, and so is
listing all pairs inside a group of many near copies.  The join therefore
works with groups and their tokens:

1. Every text becomes its set of five-word shingles and a sketch: the 64
   shingles with the smallest hashes.  Texts with equal sets are one from
   here on.
2. Similar texts are put into groups: those whose most common sketch token is
   the same, in pieces of bounded size.
3. The token-group matrix holds, for each group, the union of its members'
   tokens.  The tokens a text has in common with that union bound what it can
   share with any member, so only groups above the bound are opened.
4. An opened group is compared with the texts that reached it on the full
   shingle sets, exactly.  Only the links needed to keep texts connected
   leave the task, never all pairs.

Two texts at the threshold of 0.8 share at least 30 of the 64 sketch tokens
except with a probability of 4e-9 (a binomial tail; sets of up to 64 shingles
are in the sketch whole, and for them the bound is exact).  Very common tokens
are compared last: of two 64-token sketches with 30 tokens in common, the 38
rarest of each share at least four, in whatever order tokens are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.shared import components, saved, sorted_runs
from fxledger.llm.words import mix, split_words, window_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SKETCH_TOKENS = 64
SHARED_TOKENS = 30
SHARED_RARE_TOKENS = 4
# Counters of token use.  Their number is fixed, so the table of counts stays
# at half a megabyte whatever the number of texts.
COUNTERS = 1 << 16
# A group is closed at so many texts or shingles, which bounds a comparison's memory.
GROUP_TEXTS = 2048
GROUP_SHINGLES = 2 << 20


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, letters A-Z in lower case."""
    for words in split_words(texts, lower=True):
        full = window_hashes(words.hashes, SHINGLE_WORDS)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(full[start:end - SHINGLE_WORDS + 1])
            elif end > start:
                yield window_hashes(words.hashes[start:end], int(end - start))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, low, high, tokens = [], [], [], []
        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            low.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)) if len(found) else None)
            high.append(int(mix(found * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64).view(np.int64))
                        if len(found) else None)
            tokens.append(found[:SKETCH_TOKENS].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
             pa.array(tokens, pa.list_(pa.int64()))], names=["id", "n_shingles", "low", "high", "tokens"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        counts += np.bincount(_counter(batch.column(0).flatten().to_numpy()), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])


def _counter(tokens: np.ndarray) -> np.ndarray:
    # Sketch tokens are small hashes, so their low bits are taken.
    return tokens & (COUNTERS - 1)


def _rank_tokens(counts: np.ndarray):
    """Function that leaves each text its rarest tokens and names its most common one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rare, needed = [], [], []
            for size, tokens in zip(batch.column(1).to_pylist(), batch.column(2)):
                tokens = tokens.values.to_numpy()
                tokens = tokens[np.lexsort((tokens, counts[_counter(tokens)]))]
                shared = min(SHARED_TOKENS, -(-SIMILAR_PERCENT * size // 100))
                first.append(tokens[-1])
                rare.append(tokens[:len(tokens) - shared + SHARED_RARE_TOKENS])
                needed.append(min(SHARED_RARE_TOKENS, shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(first, pa.int64()),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(needed, pa.int32())],
                names=["id", "n_shingles", "first", "tokens", "needed"])
    return run


def connect_similar(sets: list[np.ndarray], visitors: np.ndarray) -> np.ndarray:
    """Component of each set, as the index of one of its sets, when the sets at the
    positions `visitors` are linked exactly with all others."""
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, token, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(token, kind="stable")
    holders = owners[order]
    ends = np.cumsum(uses)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    label = np.arange(len(sets))
    for i in visitors:
        own = token[bounds[i]:bounds[i + 1]]
        own = own[uses[own] > 1]
        if not len(own):
            continue
        # All holders of all of this set's tokens, one after the other.
        n = uses[own]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        shared = np.bincount(holders[np.repeat(ends[own] - n, n) + within], minlength=len(sets))
        linked = 100 * shared >= SIMILAR_PERCENT * (sizes[i] + sizes - shared)
        linked[i] = True
        met = np.unique(label[linked])
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    return label


def _compare_unit(table: pa.Table) -> pa.Table:
    """Links that connect the similar texts of one opened group and its visitors."""
    table = table.combine_chunks()
    ids = table.column("id").to_numpy()
    ids, first = np.unique(ids, return_index=True)
    texts = table.column("text").take(pa.array(first)).combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    visitors = np.flatnonzero(table.column("visitor").to_numpy()[first])
    label = connect_similar(list(shingle_sets(texts)), visitors)
    linked = label != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[label[linked]]})


def _compare_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unit in sorted_runs(batches, ["opened", "batch"]):
        yield from _compare_unit(unit).to_batches()


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Component of every text under "at least 0.8 of the shingles in common".

    Returns one row per row of `docs`: id, n_shingles and component_id, the
    smallest id reachable over links.  A text shorter than five words is one
    shingle.  A NULL text or one without words has no shingle, links with
    nothing and is its own component.  Repeated rows each get their row, equal
    texts share a component, and columns other than the two named are ignored.
    Ids must be whole numbers and not NULL.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = saved(docs.mapInArrow(_sketch_batches, "id long, n_shingles long, low long, high long, tokens array<long>"))

    counted = (sketches.select("tokens").mapInArrow(_count_batches, "counter long, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for row in counted:
        counts[row["counter"]] = row["n"]

    sets = (sketches.where("n_shingles > 0").groupBy("low", "high")
            .agg(F.min(F.struct("id", "n_shingles", "tokens")).alias("s")).select("s.*"))
    ranked = saved(sets.mapInArrow(_rank_tokens(counts),
                                   "id long, n_shingles long, first long, tokens array<long>, needed int"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = (ranked.groupBy("first").agg(F.greatest(F.ceil(F.count("*") / GROUP_TEXTS),
                                                     F.ceil(F.sum("n_shingles") / GROUP_SHINGLES)).alias("pieces"),
                                          (60 - F.floor(F.log2(F.count("*")))).cast("long").alias("rank")))
    # Numbers of large groups come first: the few texts of a small group visit a large one,
    # not the other way round.
    number = F.shiftleft("rank", 50) + F.xxhash64("first", F.pmod(F.xxhash64("id"), "pieces")).bitwiseAND(F.lit((1 << 50) - 1))
    groups = saved(ranked.join(pieces, "first")
                   .select("id", number.alias("grp"), "tokens", "needed"))

    visits = groups.select("id", "grp", "needed", F.explode("tokens").alias("token"))
    matrix = visits.select(F.col("grp").alias("opened"), "token").distinct()
    reached = (visits.join(matrix, (visits["token"] == matrix["token"]) & (matrix["opened"] < visits["grp"]))
               .groupBy("id", "opened").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
               .where("n >= needed").select("id", "opened"))
    # Texts also visit their own group.  Many visitors come in batches, and each
    # batch meets all members.
    members = groups.select("id", F.col("grp").alias("opened"))
    visitors = saved(reached.unionByName(members))
    batches = (visitors.groupBy("opened").agg(F.count("*").alias("n")).where("n > 1")
               .select("opened", F.ceil(F.col("n") / GROUP_TEXTS).cast("int").alias("batches")))
    units = (visitors.join(batches, "opened")
             .select("opened", F.pmod(F.xxhash64("id"), "batches").cast("int").alias("batch"), "id",
                     F.lit(True).alias("visitor"))
             .unionByName(members.join(batches, "opened")
                          .select("opened", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)).alias("batch"), "id",
                                  F.lit(False).alias("visitor")))
             .groupBy("opened", "batch", "id").agg(F.max("visitor").alias("visitor")))
    links = (units.join(docs, "id").select("opened", "batch", "id", "visitor", "text")
              .repartition(parts, "opened", "batch").sortWithinPartitions("opened", "batch")
             .mapInArrow(_compare_units, "a long, b long"))
    found = components(links)

    leaders = (sketches.where("n_shingles > 0").groupBy("low", "high").agg(F.min("id").alias("node"))
               .join(found, "node", "left")
               .select("low", "high", F.coalesce("component", "node").alias("component_id")))
    return (sketches.join(leaders, ["low", "high"], "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))

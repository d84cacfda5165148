"""Near-duplicate vectors by cosine similarity, found with spherical-cap filters.

A filter is a random direction; a vector passes it when it lies in the cap
around it.  Directions are products: the vector is turned at random and cut
into two halves, each half has its own small code book, and every pair of
codes is one direction.  The directions a vector passes are listed from the
two short lists of code scores, without scoring all products.  Vectors that
pass a common filter meet there, and their cosine is computed exactly.

With 128 codes a half there are 16,384 directions for each turn, of which a
vector passes about 17; two vectors with a cosine of 0.93 have some ten in
common on average.  Because products share codes, hits come in clusters and
one turn misses up to 1 in 200 pairs near that cosine; two independent turns
leave a few in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.shared import components, saved, sorted_runs

MIN_COSINE = 0.93
CODES = 128
# Independent turns, each with its own directions.
TURNS = 2
# Filters that a vector passes on average for each turn; sets the height of the caps.
PASSED_FILTERS = 17
# Vectors compared with one another at once: a fuller filter is split into
# pieces, and every two pieces meet.
PIECE_VECTORS = 1024


@lru_cache(maxsize=16)
def code_books(dims: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One random turn, the code books of the two halves and the cap height for vectors of `dims` components."""
    random = np.random.default_rng([dims, number])
    turn, _ = np.linalg.qr(random.standard_normal((dims, dims)))
    half = (dims + 1) // 2
    books = [random.standard_normal((CODES, n)) for n in (half, dims - half)]
    # Codes of one length make all directions equally long.
    books = [b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300) * np.sqrt(b.shape[1]) for b in books]
    units = random.standard_normal((256, dims))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    scores = (units[:, :half] @ books[0].T)[:, :, None] + (units[:, half:] @ books[1].T)[:, None, :]
    return turn, *books, float(np.quantile(scores, 1 - PASSED_FILTERS / CODES ** 2))


def passed_filters(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of all directions whose cap holds the unit vectors of `units`, by row.

    The best-scoring direction of a vector always counts, so every vector has
    a filter and copies always meet.
    """
    found = []
    for number in range(TURNS):
        turn, first, second, height = code_books(units.shape[1], number)
        turned = units @ turn
        left = turned[:, :first.shape[1]] @ first.T
        right = turned[:, first.shape[1]:] @ second.T
        best = right.max(axis=1)
        height = np.minimum(height, left.max(axis=1) + best - 1e-9)
        row, code = np.nonzero(left >= (height - best)[:, None])
        at, other = np.nonzero(right[row] >= (height[row] - left[row, code])[:, None])
        found.append((row[at], (number * CODES + code[at]) * CODES + other))
    row, passed = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(row, kind="stable")
    return row[order], passed[order]


def _filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 2048):
            batch = whole.slice(start, 2048)
            vectors = batch.column("vector").to_pylist()
            dims = np.array([len(v) for v in vectors])
            for n in np.unique(dims):
                rows = np.flatnonzero(dims == n)
                x = np.array([vectors[i] for i in rows], dtype=np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                row, found = passed_filters(x)
                # Sorted by row; a row carries all its filters, to tell where a pair meets first.
                cuts = np.searchsorted(row, np.arange(len(rows) + 1))
                lists = [np.sort(found[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                taken = pa.array(rows[row])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(taken), batch.column("copies").take(taken),
                     batch.column("label").take(taken), pa.array(np.full(len(row), n), pa.int32()),
                     pa.array(found, pa.int32()), pa.array([x[i].tobytes() for i in row], pa.binary()),
                     pa.array([lists[i].astype(np.int32).tobytes() for i in row], pa.binary())],
                    names=["id", "copies", "label", "dims", "filter", "unit", "filters"])


def _links_at_filter(table: pa.Table) -> pa.Table | None:
    """Links that two pieces of one filter's vectors have there.

    A pair counts only at the first filter its vectors share, so the counts of
    all filters add up.  Rows with a count of 0 connect linked vectors.
    """
    here, low, high = (table.column(c)[0].as_py() for c in ("filter", "low", "high"))
    ids, copies, piece = (table.column(c).to_numpy() for c in ("id", "copies", "piece"))
    units = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(ids), -1)
    rows, others = np.flatnonzero(piece == low), np.flatnonzero(piece == high)
    linked = units[rows] @ units[others].T >= MIN_COSINE
    linked &= ids[rows][:, None] != ids[others][None, :]
    some, met = linked.any(axis=1), linked.any(axis=0)
    if not some.any():
        return None
    rows, others, linked = rows[some], others[met], linked[np.ix_(some, met)]
    earlier = {i: f[f < here] for i in np.union1d(rows, others)
               for f in [np.frombuffer(table.column("filters")[i].as_py(), np.int32)]}
    known = np.unique(np.concatenate(list(earlier.values())))
    passes = np.zeros((len(ids), len(known)), dtype=np.float32)
    for i, filters in earlier.items():
        passes[i, np.searchsorted(known, filters)] = 1
    linked &= passes[rows] @ passes[others].T == 0
    a, b = _joining_links(linked, ids[rows], ids[others])
    counted, n = [ids[rows], a], [linked @ copies[others], np.zeros(len(a), dtype=np.int64)]
    partner = [ids[rows], b]
    if low != high:
        counted, n, partner = [ids[others], *counted], [copies[rows] @ linked, *n], [ids[others], *partner]
    return pa.table({"id": np.concatenate(counted), "n": np.concatenate(n), "partner": np.concatenate(partner)})


def _joining_links(linked: np.ndarray, row_ids: np.ndarray, other_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked vector with the smallest id of its component in one comparison."""
    ids, at = np.unique(np.concatenate((row_ids, other_ids)), return_inverse=True)
    rows, others = at[:len(row_ids)], at[len(row_ids):]
    label = np.arange(len(ids))
    for i in np.flatnonzero(linked.any(axis=1)):
        met = np.unique(np.append(label[others[linked[i]]], label[rows[i]]))
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in sorted_runs(batches, ["label", "dims", "filter", "low", "high"]):
        if table.num_rows > 1 and (found := _links_at_filter(table)) is not None:
            yield from found.to_batches()


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label") -> DataFrame:
    """Links between vectors of one label whose cosine is at least 0.93.

    Returns one row per row of `vectors`: id, n_links (other rows linked with
    it), component_id (smallest id reachable over links, itself included) and
    kept (whether it is that smallest one).  Vectors that are NULL, zero or
    hold a NULL or non-finite component, and those without a label, link with
    nothing; so do vectors of different length.  Equal vectors are compared
    once and counted each.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = saved(rows.where("vector is not null").groupBy("label", "vector")
                     .agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    passed = saved(distinct.select(F.col("first_id").alias("id"), "copies", F.col("label").cast("string"), "vector")
                   .mapInArrow(_filter_batches, "id long, copies long, label string, dims int, filter int, "
                                                "unit binary, filters binary"))
    place = ["label", "dims", "filter"]
    pieces = (passed.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1")
              .select(*place, F.ceil(F.col("n") / PIECE_VECTORS).cast("int").alias("pieces")))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (passed.join(pieces, place)
           .withColumn("piece", F.pmod(F.xxhash64("id"), "pieces").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
           .withColumn("low", F.least("piece", "other")).withColumn("high", F.greatest("piece", "other"))
           .repartition(parts, *place, "low", "high").sortWithinPartitions(*place, "low", "high")
           .select("id", "copies", *place, "piece", "low", "high", "unit", "filters"))
    links = saved(met.mapInArrow(_link_batches, "id long, n long, partner long"))

    counts = links.groupBy("id").agg(F.sum("n").alias("n")).withColumnRenamed("id", "first_id")
    found = components(links.select(F.col("id").alias("a"), F.col("partner").alias("b")))
    classes = (distinct.join(counts, "first_id", "left").join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(classes, ["label", "vector"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))

"""Nearest neighbours by inner product, searched in a small random projection.

Vectors get one more component that makes them all equally long, so that the
largest inner product belongs to the smallest distance.  Eight random sums of
the components then stand for a vector.  Divided by the true squared distance,
the squared distance between two such projections follows a chi-square
distribution with eight degrees of freedom, whatever the data look like.

A kd-tree cuts the projected space into cells.  A query visits cells in order
of their projected distance and computes exact inner products there.  It stops
at the first cell so far out that a vector nearer than the worst neighbour
found so far would have been met before with probability `CERTAINTY`.  The
same test works on two levels: between the cells that Spark spreads over
tasks, and between the leaves of a smaller tree inside a task.

Where the data have clusters, few cells are visited.  Where they have none, no
projection can tell near from far and queries visit most cells; queries and
vectors then meet in blocks of fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.shared import saved, sorted_runs

PROJECTED = 8
CERTAINTY = 0.97
# The tree of cells is fitted on about so many vectors; every vector then gets its cell.
SAMPLE_VECTORS = 1 << 16
# Vectors in a cell on average, and the fewest and most halvings that make the cells.
CELL_VECTORS = 1 << 15
MIN_DEPTH, MAX_DEPTH = 5, 10
LEAF_VECTORS = 256
# Queries and vectors that meet in one task; fuller cells are split into pieces.
PIECE_ROWS = 1 << 15
QUERIES_AT_ONCE = 4096
# Allows for the last digits in which two ways of summing differ.
SLACK = 1e-9


def chi_square_limit(certainty: float, degrees: int) -> float:
    """Value below which a chi-square variable with an even number of degrees stays with the given probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (middle, high) if 1 - above < certainty else (low, middle)
    return high


class Tree(NamedTuple):
    """kd-tree of equal depth everywhere: node 1 is the root, node k has the children 2k and 2k + 1."""
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Tree:
        """Halve the points along their widest axis, `depth` times."""
        tree = cls(np.zeros(1 << depth, dtype=np.int64), np.zeros(1 << depth))
        node = np.ones(len(points), dtype=np.int64)
        for k in range(1, 1 << depth):
            rows = np.flatnonzero(node == k)
            if len(rows):
                own = points[rows]
                tree.axes[k] = axis = np.argmax(np.ptp(own, axis=0))
                tree.cuts[k] = np.median(own[:, axis])
                node[rows] = 2 * k + (own[:, axis] >= tree.cuts[k])
        return tree

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.ones(len(points), dtype=np.int64), np.arange(len(points))
        while len(node) and node[0] < len(self.cuts):
            node = 2 * node + (points[rows, self.axes[node]] >= self.cuts[node])
        return node - len(self.cuts)

    def boxes(self, dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper corners of all leaves, infinite at the outside."""
        n = len(self.cuts)
        low, high = np.full((2 * n, dims), -np.inf), np.full((2 * n, dims), np.inf)
        for k in range(1, n):
            low[2 * k:2 * k + 2], high[2 * k:2 * k + 2] = low[k], high[k]
            high[2 * k, self.axes[k]] = low[2 * k + 1, self.axes[k]] = self.cuts[k]
        return low[n:], high[n:]


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        x = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - x, x - high[:, axis]), 0) ** 2
    return total


class Space(NamedTuple):
    """What all tasks must agree on: components, largest squared length, and bytes of a component."""
    dims: int
    longest: float
    kind: str

    def unpack(self, column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), self.kind).reshape(-1, self.dims).astype(np.float64)

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        sums = np.random.default_rng(self.dims).standard_normal((self.dims + 1, PROJECTED))
        filled = 0.0 if query else np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0))
        return vectors @ sums[:-1] + np.multiply.outer(np.broadcast_to(filled, len(vectors)), sums[-1])

    def reach(self, vectors: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Squared projected distance at which the stopping test holds for queries with a given worst neighbour."""
        distance = (vectors ** 2).sum(axis=1) + self.longest - 2 * worst
        return chi_square_limit(CERTAINTY, PROJECTED) * np.maximum(distance, 0) + SLACK


def _matrix(column: pa.Array, dims: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), max(dims, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column(0))
            yield pa.RecordBatch.from_pydict({"n": [len(vectors)], "dims": [vectors.shape[1]],
                                              "longest": [float((vectors ** 2).sum(axis=1).max())]})


def _place_batches(space: Space, tree: Tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), space.dims)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(tree.leaf_of(space.project(vectors)), pa.int32()),
                 pa.array([v.tobytes() for v in vectors.astype(space.kind)], pa.binary())], names=["id", "cell", "vector"])
    return run


def _visit_batches(space: Space, tree: Tree, nearest: bool):
    """The nearest cell of each query, or all others that the stopping test leaves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = tree.boxes(PROJECTED)
        for whole in batches:
            for start in range(0, whole.num_rows, QUERIES_AT_ONCE):
                batch = whole.slice(start, QUERIES_AT_ONCE)
                vectors = space.unpack(batch.column("vector"))
                far = box_distances(space.project(vectors, query=True), low, high)
                home = far.argmin(axis=1)
                if nearest:
                    row, cell = np.arange(len(home)), home
                else:
                    far[np.arange(len(home)), home] = np.inf
                    row, cell = np.nonzero(far <= space.reach(vectors, batch.column("worst").to_numpy())[:, None])
                # In parts, since one query may visit every cell.
                for a in range(0, len(row), QUERIES_AT_ONCE):
                    own = batch.take(pa.array(row[a:a + QUERIES_AT_ONCE]))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(cell[a:a + QUERIES_AT_ONCE], pa.int32())],
                                                     names=[*own.schema.names, "cell"])
    return run


class Best:
    """The best neighbours found so far of some queries, best first and equal ones by id."""

    def __init__(self, worst: np.ndarray, wanted: int):
        self.worst = worst.copy()
        self.scores = np.full((len(worst), wanted), -np.inf)
        self.ids = np.full((len(worst), wanted), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, exact, ids: np.ndarray) -> None:
        """Take in vectors with the ids `ids`, given their rough scores and a function for exact ones."""
        hit = scores.max(axis=1) >= self.worst[rows] - SLACK
        rows, scores = rows[hit], scores[hit]
        wanted = self.scores.shape[1]
        if not len(rows):
            return
        line = self.worst[rows]
        if scores.shape[1] > wanted:
            line = np.maximum(line, np.partition(scores, -wanted, axis=1)[:, -wanted])
        row, column = np.nonzero((scores >= line[:, None] - SLACK) & (scores > -np.inf))
        found = exact(rows[row], column)
        at = np.concatenate((np.repeat(np.arange(len(rows)), wanted), row))
        score = np.concatenate((self.scores[rows].ravel(), found))
        own = np.concatenate((self.ids[rows].ravel(), ids[column]))
        order = np.lexsort((own, -score, at))
        firsts = np.searchsorted(at[order], np.arange(len(rows)))
        kept = order[firsts[:, None] + np.arange(wanted)]
        self.scores[rows], self.ids[rows] = score[kept], own[kept]
        self.worst[rows] = np.maximum(self.worst[rows], self.scores[rows, -1])


def search(space: Space, query_ids: np.ndarray, queries: np.ndarray, worst: np.ndarray, ids: np.ndarray,
           vectors: np.ndarray, wanted: int) -> Best:
    """Best neighbours of each query among `vectors`, other than those with its own id."""
    best = Best(worst, wanted)
    points = space.project(vectors)
    tree = Tree.fit(points, max(0, math.ceil(math.log2(len(points) / LEAF_VECTORS))))
    leaf = tree.leaf_of(points)
    order = np.argsort(leaf, kind="stable")
    starts = np.flatnonzero(np.diff(leaf[order], prepend=-1))
    ends = np.append(starts[1:], len(order))
    far = box_distances(space.project(queries, query=True), np.minimum.reduceat(points[order], starts),
                        np.maximum.reduceat(points[order], starts))
    turns = np.argsort(far, axis=1)
    going = np.arange(len(queries))
    for step in range(len(starts)):
        at = turns[going, step]
        near = far[going, at] <= space.reach(queries[going], best.worst[going])
        going, at = going[near], at[near]
        for one in np.unique(at):
            rows, own = going[at == one], order[starts[one]:ends[one]]
            scores = queries[rows] @ vectors[own].T
            scores[query_ids[rows][:, None] == ids[own]] = -np.inf
            # One fixed way of summing, so that equal vectors get equal scores.
            best.add(rows, scores, lambda q, v: (queries[q] * vectors[own[v]]).sum(axis=1), ids[own])
    return best


def _search_batches(space: Space, wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in sorted_runs(batches, ["cell", "piece", "part"]):
            ids, asks = unit.column("id").to_numpy(), unit.column("worst").is_valid().to_numpy()
            vectors = space.unpack(unit.column("vector"))
            worst = unit.column("worst").to_numpy()
            held, asked = np.flatnonzero(~asks), np.flatnonzero(asks)
            for a in range(0, len(asked) if len(held) else 0, QUERIES_AT_ONCE):
                own = asked[a:a + QUERIES_AT_ONCE]
                best = search(space, ids[own], vectors[own], worst[own], ids[held], vectors[held], wanted)
                row, place = np.nonzero(best.scores > -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[own][row], best.ids[row, place], best.scores[row, place])],
                                                 names=["query_id", "vec_id", "score"])
    return run


def _meet(visits: DataFrame, placed: DataFrame) -> DataFrame:
    """Queries and vectors of one cell side by side, in units of bounded size."""
    def pieces(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias(name))

    # One row per cell, of which there are 1,024 at most.
    sizes = F.broadcast(pieces(placed, "pieces").join(pieces(visits, "parts"), "cell"))

    def own(n: str):
        return F.pmod(F.xxhash64("id"), n).cast("int")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    asked = visits.join(sizes, "cell").select("cell", every("pieces").alias("piece"), own("parts").alias("part"), "id", "vector", "worst")
    held = placed.join(sizes, "cell").select("cell", own("pieces").alias("piece"), every("parts").alias("part"), "id", "vector",
                                             F.lit(None).cast("double").alias("worst"))
    unit = ["cell", "piece", "part"]
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return asked.unionByName(held).repartition(parts, *unit).sortWithinPartitions(*unit)


def nearest_vectors(vectors: DataFrame, asks: str, wanted: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Neighbours with the largest inner product of every row for which the SQL condition `asks` holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision: the best `wanted` rows found, equal scores by ascending
    id.  All rows but those with the query's own id are searched.  Vectors that
    are NULL, zero or hold a NULL or non-finite component neither ask nor are
    found; a shorter vector counts as filled up with zeros.  Rows that repeat
    an id and a vector count once; of different vectors with one id each is
    found, and the smallest asks.  Ids must not be NULL.  An empty table gives
    no rows; other columns are ignored unless `asks` names them.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    taking_part = vectors.where(vector.isNotNull()).where(usable)
    both = [F.col(id_column).cast("long").alias("id"), vector.alias("vector")]
    rows, queries = taking_part.select(*both), taking_part.where(asks).select(*both)

    seen = (rows.select("vector").mapInArrow(_measure_batches, "n long, dims long, longest double")
            .agg(F.sum("n").alias("n"), F.max("dims").alias("dims"), F.max("longest").alias("longest")).first())
    n = seen["n"] or 0
    kind = "<f4" if rows.schema["vector"].dataType.elementType.simpleString() == "float" else "<f8"
    space = Space(seen["dims"] or 1, seen["longest"] or 0.0, kind)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(n // SAMPLE_VECTORS + 1)) == 0).select("vector").toArrow()
    points = [_matrix(batch.column(0), space.dims) for batch in sample.to_batches() if batch.num_rows]
    depth = min(max(math.ceil(math.log2(max(n, 1) / CELL_VECTORS)), MIN_DEPTH), MAX_DEPTH)
    tree = Tree.fit(np.unique(space.project(np.concatenate(points)), axis=0) if points else np.zeros((0, PROJECTED)), depth)

    # Of equal vectors only the first ids can be among the best, the query's own one apart.
    copies = Window.partitionBy("vector").orderBy("id")
    first = (rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= wanted + 1)
             .select("id", "vector").dropDuplicates(["vector", "id"]))
    placed = saved(first.mapInArrow(_place_batches(space, tree), "id long, cell int, vector binary"))
    asking = saved(queries.groupBy("id").agg(F.min("vector").alias("vector"))
                   .mapInArrow(_place_batches(space, tree), "id long, cell int, vector binary").drop("cell"))

    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best, state = None, asking.withColumn("worst", F.lit(float("-inf")))
    for nearest in (True, False):
        visits = state.mapInArrow(_visit_batches(space, tree, nearest), "id long, vector binary, worst double, cell int")
        found = _meet(visits, placed).select("cell", "piece", "part", "id", "vector", "worst").mapInArrow(
            _search_batches(space, wanted), "query_id long, vec_id long, score double")
        found = found if best is None else found.unionByName(best.drop("rank"))
        best = saved(found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= wanted))
        worst = best.where(F.col("rank") == wanted).select(F.col("query_id").alias("id"), F.col("score").alias("worst"))
        state = asking.join(worst, "id", "left").select("id", "vector", F.coalesce("worst", F.lit(float("-inf"))).alias("worst"))
    return best.select("query_id", "rank", "vec_id", "score")

"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks that are split into pre-tokens in
parallel, each from its own start.  A chunk that starts inside a word begins
with wrong pre-tokens but falls into step with its predecessor soon.  The
first place in the overlap where both end a pre-token is where they are
stitched: from a shared boundary on, splitting depends only on what follows.
The pieces between stitches are then encoded on their own, and their ids,
joined in order, are those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 512
# White space of the split pattern, for Spark's regular expressions.
WHITE = r"\s\x0B\x1C-\x1F\x85\p{Z}"


@lru_cache(maxsize=2)
def encoding(rank_file: str, pattern: str):
    """The tokenizer of a rank file (base64 token and rank on each line)."""
    import tiktoken
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _digest_row(encoder, ids: np.ndarray) -> tuple[int, str, str]:
    ids = ids.tolist()
    return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(encoder.decode_bytes(ids)).hexdigest())


def _result(ids: pa.Array, rows: list, tokens: list | None) -> pa.RecordBatch:
    n, first, second = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n, pa.int64()), pa.array(first, pa.string()), pa.array(second, pa.string()),
         pa.array(tokens if tokens is not None else [None] * len(rows), pa.list_(pa.int32()))],
        names=["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])


def _encode_whole(rank_file: str, pattern: str, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(rank_file, pattern)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                found = [np.array(encoder.encode_ordinary(t.as_py() or ""), dtype=np.int32) for t in batch.column(1)]
                yield _result(batch.column(0), [_digest_row(encoder, x) for x in found], found if keep_ids else None)
    return run


def _split_chunks(pattern: str):
    """Add the ends of a chunk's pre-tokens, as places in the text, in its two overlaps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        split = regex.compile(pattern)
        for batch in batches:
            heads, tails = [], []
            for chunk, text in zip(batch.column("chunk").to_pylist(), batch.column("text").to_pylist()):
                # A pre-token that ends in white space may end elsewhere once more text follows.
                ends = np.array([m.end() for m in split.finditer(text) if not m[0][-1].isspace() and m.end() < len(text)],
                                dtype=np.int64)
                heads.append(ends[ends < OVERLAP_CHARS] + chunk * CHUNK_CHARS)
                tails.append(ends[ends >= CHUNK_CHARS] + chunk * CHUNK_CHARS)
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, kind), pa.array(tails, kind)],
                                             names=[*batch.schema.names, "head", "tail"])
    return run


def _encode_pieces(rank_file: str, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(rank_file, pattern)
        for batch in batches:
            found = [np.array(encoder.encode_ordinary(t.as_py()), dtype=np.int32).tobytes() for t in batch.column("piece")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), batch.column("chunk"),
                                              pa.array(found, pa.binary())], names=["row", "id", "chunk", "ids"])
    return run


def _join_pieces(rank_file: str, pattern: str, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(rank_file, pattern)
        for batch in batches:
            found = [np.frombuffer(b"".join(p["ids"] for p in pieces.as_py()), np.int32) for pieces in batch.column(1)]
            yield _result(batch.column(0), [_digest_row(encoder, x) for x in found], found if keep_ids else None)
    return run


def encode_texts(docs: DataFrame, rank_file: str, pattern: str, keep_ids: bool = True, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the check that they decode to it.

    Returns one row per row of `docs`: id, n_tokens, ids_sha256 (of the decimal
    ids joined by commas), decoded_sha256 (of the decoded bytes) and, with
    `keep_ids`, the ids (else NULL).  Special tokens are never produced.  A
    NULL or empty text has no tokens; repeated rows are encoded each; other
    columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    result = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
    last = F.floor((F.length("text") - 1) / CHUNK_CHARS).cast("int")
    # A word that ends within an overlap makes sure of a common boundary there; a text
    # that runs on without white space through a whole overlap is encoded in one go.
    meets = F.forall(F.sequence(F.lit(1), last), lambda i: F.substring(
        "text", i * CHUNK_CHARS + 2, F.lit(OVERLAP_CHARS - 3)).rlike(f"[^{WHITE}][{WHITE}]"))
    long = F.when(F.length("text") > CHUNK_CHARS, meets).otherwise(False)
    whole = docs.where(~long).mapInArrow(_encode_whole(rank_file, pattern, keep_ids), result)

    chunks = (docs.where(long).withColumn("row", F.monotonically_increasing_id())
              .select("row", "id", "text", F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
              .select("row", "id", "chunk", F.substring("text", F.col("chunk") * CHUNK_CHARS + 1,
                                                        F.lit(CHUNK_CHARS + OVERLAP_CHARS)).alias("text")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = chunks.repartition(parts, "row", "chunk").mapInArrow(
        _split_chunks(pattern), f"row long, id {kind}, chunk int, text string, head array<long>, tail array<long>")
    in_order = Window.partitionBy("row").orderBy("chunk")
    start = F.coalesce(F.array_min(F.array_intersect("head", F.lag("tail").over(in_order))), F.lit(0))
    end = F.coalesce(F.array_min(F.array_intersect("tail", F.lead("head").over(in_order))),
                     F.col("chunk") * CHUNK_CHARS + F.length("text"))
    pieces = (split.withColumn("start", start).withColumn("end", end)
              .select("row", "id", "chunk", F.substring("text", (F.col("start") - F.col("chunk") * CHUNK_CHARS + 1).cast("int"),
                                                        (F.col("end") - F.col("start")).cast("int")).alias("piece"))
              .mapInArrow(_encode_pieces(rank_file, pattern), f"row long, id {kind}, chunk int, ids binary"))
    stitched = (pieces.groupBy("row", "id").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("pieces"))
                .select("id", "pieces").mapInArrow(_join_pieces(rank_file, pattern, keep_ids), result))
    return whole.unionByName(stitched).withColumnRenamed("id", id_column)

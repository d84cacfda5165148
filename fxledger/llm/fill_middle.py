"""Fill-in-the-middle training texts, and the texts they were made from.

A text is cut twice at line starts; the middle then moves to the end, behind
marks that tell the parts.  No text is cut or joined by itself: within a part
every byte moves by the same distance, so a difference array over a batch of
texts holds one entry where a part starts, its running total is the way each
byte goes, and one numpy scatter writes all outputs of the batch.  Going back,
the same distances are read off the marks and a gather collects the bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
# Parts of a text by place, in the order in which each form writes them.
PLACES = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
# Texts of so many bytes are rearranged together; a longer one is taken alone.
SLICE_BYTES = 4 << 20
# Bytes whose distances are held at once.
MOVED_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Choice:
    """How texts are drawn: the seed of the draw, and the percentages of texts
    that are rearranged and of these that start with the suffix."""
    seed: int = 7
    moved_percent: int = 100
    suffix_first_percent: int = 50

    def draw(self, text_id: int | None) -> tuple[int, int, int, int]:
        """Four numbers below 2^32 that depend on the id alone."""
        digest = hashlib.sha256(f"{self.seed}:{text_id}".encode()).digest()
        return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts; a NULL text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def distances(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """How far each of `size` bytes moves, in runs (first byte, distances).

    Part k starts at byte starts[k], in ascending order, and moves by
    shifts[k]; of parts that start at one byte all but the last are empty.
    """
    steps = np.diff(shifts, prepend=0)
    total = 0
    for first in range(0, size, MOVED_AT_ONCE):
        change = np.zeros(min(MOVED_AT_ONCE, size - first), dtype=np.int64)
        a, b = np.searchsorted(starts, (first, first + len(change)))
        np.add.at(change, starts[a:b] - first, steps[a:b])
        change[0] += total
        moved = np.cumsum(change)
        total = moved[-1]
        yield first, moved


def _text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def cut_places(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of lines of each text, its two cuts as byte places in ascending order)."""
    ends = np.flatnonzero(data == 10) + 1
    before = np.searchsorted(ends, offsets, side="right")
    whole = np.diff(before)
    last = np.zeros(len(whole), dtype=np.int64)
    last[whole > 0] = ends[before[1:][whole > 0] - 1]
    lines = whole + (np.maximum(last, offsets[:-1]) < offsets[1:])
    chosen = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1)
    after = np.append(ends, len(data))[np.minimum(before[:-1, None] + np.maximum(chosen, 1) - 1, len(ends))]
    places = np.where(chosen == 0, offsets[:-1, None], np.minimum(after, offsets[1:, None]))
    return lines, places


def rearranged(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the outputs; `forms` holds a key of PLACES or 'plain' for each text."""
    moved = np.flatnonzero(forms != "plain")
    marks = len("".join(MARKS).encode())
    sizes = np.diff(offsets)
    sizes[moved] += marks
    ends = np.concatenate(([0], np.cumsum(sizes)))
    parts = np.stack((offsets[:-1], cuts[:, 0], cuts[:, 1], offsets[1:]), axis=1)
    lengths = np.diff(parts, axis=1)
    starts, places = parts[:, :3], parts[:, :3] + (ends[:-1] - offsets[:-1])[:, None]
    out = np.empty(ends[-1], dtype=np.uint8)
    for form, order in PLACES.items():
        rows = np.flatnonzero(forms == form)
        at = ends[rows]
        for part in order:
            mark = np.frombuffer((PREFIX, MIDDLE, SUFFIX)[part].encode(), dtype=np.uint8)
            out[at[:, None] + np.arange(len(mark))] = mark
            at = at + len(mark)
            places[rows, part] = at
            at = at + lengths[rows, part]
    for first, distance in distances(starts.ravel(), (places - starts).ravel(), len(data)):
        out[np.arange(first, first + len(distance)) + distance] = data[first:first + len(distance)]
    return out, ends


def _fill_batches(choice: Choice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in slices(batch.column(1)):
                n = len(offsets) - 1
                own = ids.slice(first, n)
                draws = np.array([choice.draw(i) for i in own.to_pylist()], dtype=np.int64)
                lines, cuts = cut_places(data, offsets, draws)
                texts = _text_array(data, offsets)
                marked = np.logical_or.reduce([pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in MARKS])
                plain = marked | (np.diff(offsets) == 0) | (draws[:, 2] % 100 >= choice.moved_percent)
                forms = np.where(plain, "plain", np.where(draws[:, 3] % 100 < choice.suffix_first_percent, "spm", "psm"))
                starts_character = (data & 0xC0) != 0x80
                counts = [[np.count_nonzero(starts_character[a:b]) for a, b in zip(*ends)]
                          for ends in ((offsets[:-1], cuts[:, 0]), (cuts[:, 0], cuts[:, 1]))]
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(lines, pa.int64()), pa.array(forms.tolist(), pa.string()),
                     *[pa.array(c, pa.int64(), mask=plain) for c in map(np.array, counts)],
                     _text_array(*rearranged(data, offsets, cuts, forms)).cast(pa.string())],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def _mark_places(data: np.ndarray, offsets: np.ndarray, mark: str) -> np.ndarray:
    """Place behind the mark in each text that holds it once."""
    code = mark.encode()
    hit = np.ones(max(len(data) - len(code) + 1, 0), dtype=bool)
    for i, value in enumerate(code):
        hit &= data[i:len(hit) + i] == value
    at = np.flatnonzero(hit)
    text = np.searchsorted(offsets, at, side="right") - 1
    # Bytes of two texts can look like a mark where they meet.
    inside = at + len(code) <= offsets[text + 1]
    at, text = at[inside], text[inside]
    places = np.zeros(len(offsets) - 1, dtype=np.int64)
    places[text] = at + len(code)
    return places


def restored(data: np.ndarray, offsets: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts that the outputs were made from."""
    sizes = np.diff(offsets)
    sizes[forms != "plain"] -= len("".join(MARKS).encode())
    ends = np.concatenate(([0], np.cumsum(sizes)))
    # By place in the text: where each part starts in the outputs, and how long it is.
    begins = np.repeat(offsets[:-1, None], 3, axis=1)
    lengths = np.zeros((len(sizes), 3), dtype=np.int64)
    lengths[:, 0] = sizes
    marks = (PREFIX, MIDDLE, SUFFIX)
    found = np.stack([_mark_places(data, offsets, m) for m in marks], axis=1)
    for form, order in PLACES.items():
        rows = np.flatnonzero(forms == form)
        begins[rows] = found[rows]
        for part, following in zip(order, (*order[1:], None)):
            end = offsets[rows + 1] if following is None else found[rows, following] - len(marks[following].encode())
            lengths[rows, part] = end - found[rows, part]
    starts = ends[:-1, None] + np.cumsum(lengths, axis=1) - lengths
    out = np.empty(ends[-1], dtype=np.uint8)
    for first, distance in distances(starts.ravel(), (begins - starts).ravel(), len(out)):
        out[first:first + len(distance)] = data[np.arange(first, first + len(distance)) + distance]
    return out, ends


def _restore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *kept, forms, outputs = batch.columns
        names = np.array(forms.to_pylist(), dtype=object)
        for first, data, offsets in slices(outputs):
            n = len(offsets) - 1
            texts = _text_array(*restored(data, offsets, names[first:first + n])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*[c.slice(first, n) for c in kept], texts],
                                             names=[*batch.schema.names[:-2], "restored"])


def fill_in_middle(docs: DataFrame, choice: Choice = Choice(), id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Every text rearranged for fill-in-the-middle training.

    Returns one row per row of `docs`: id, n (lines), form, prefix_chars and
    middle_chars (code points, NULL in a plain text) and output.  The form is
    'psm' (prefix, suffix, middle), 'spm' (suffix first) or 'plain' for a text
    left as it is: one that is empty, holds a mark, or was not drawn.  A NULL
    text counts as empty; rows that repeat an id are cut by the same draw; an
    empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_fill_batches(choice), "id long, n long, form string, prefix_chars long, middle_chars long, "
                                                  "output string").withColumnRenamed("id", id_column)


def restore_texts(filled: DataFrame) -> DataFrame:
    """The texts that `fill_in_middle` rearranged, from the columns form and output alone.

    Those two make way for the column restored; all others are kept.
    """
    kept = [c for c in filled.columns if c not in ("form", "output")]
    schema = ", ".join(f"`{c}` {filled.schema[c].dataType.simpleString()}" for c in kept)
    return filled.select(*kept, "form", "output").mapInArrow(_restore_batches, f"{schema}, restored string")

"""Search for credentials in texts, also where they are encoded.

Each text is the first layer.  Every layer is scanned, then unwrapped: percent
escapes, backslash escapes, base64 and compressed data each give a new layer,
which is treated alike unless the same text was seen from the same place; copies
elsewhere in the text are layers of their own.  The search ends when nothing new
comes up.  Every piece of a layer keeps the span of the original text that it
came from, so a credential found three layers deep is reported, and can be
blanked, in the text as given.
"""

from __future__ import annotations

import binascii
import codecs
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})")
# Base64 of either alphabet, joined across the line ends (also written as \\n) that wrap it.
CODE = "[A-Za-z0-9+/_-]"
WRAP = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t>]*")
BASE64 = re.compile(rf"(?<!{CODE})(?={CODE}{{16}}|{CODE}++{WRAP.pattern}{CODE}){CODE}++(?:{WRAP.pattern}{CODE}++)*+={{0,2}}")
MIN_CODE = 16
ONE_ALPHABET = str.maketrans("-_", "+/")
# No credential is shorter than 12 characters.
READABLE = re.compile(rb"(?:[\t-\r\x1c-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}){12,}")
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
# Fewer decoded bytes than this at the start of a line can be a plain word that happens to be readable.
CHANCE_BYTES = 8
# Compressed data is unpacked and scanned in pieces of about this many bytes, so its full size never matters.
PIECE_BYTES = 1 << 20
# Up to the last place where no credential or code can be cut: between two words, or after a character that none holds.
WHOLE_PART = re.compile(r"""(?s).*(?:(?<=[^\s:=>])\x20(?=[^\s:=>])|[^\w\s+/.=:"'\\%>-])""")
GAP = re.compile(r"""[^\w+/.=:"'\\%>-]""")
BLANK = "[secret]"
# Compressed data without a break for so many characters is searched in parts, which share the second number of them.
MAX_RUN, OVERLAP = 1 << 23, 1 << 16


class Piece(NamedTuple):
    """Characters of a layer from one place of the original: copied one by one from
    `start` on, or, where `end` is given, all made from the characters between both."""
    at: int
    start: int
    end: int | None


class Layer(NamedTuple):
    """A text and the pieces that say where its characters came from."""
    text: str
    pieces: list[Piece]

    def within(self, start: int, end: int) -> Iterator[Piece]:
        """The pieces of characters `start` to `end`, cut to them."""
        for i in range(bisect_right(self.pieces, start, key=_AT) - 1, bisect_left(self.pieces, end, key=_AT)):
            at, first, last = self.pieces[i]
            cut = max(start - at, 0)
            yield Piece(at + cut, first + cut if last is None else first, last)

    def span(self, start: int, end: int) -> tuple[int, int]:
        pieces = list(self.within(start, end))
        after = [p.at for p in pieces[1:]] + [end]
        return pieces[0].start, max(p.start + stop - p.at if p.end is None else p.end for p, stop in zip(pieces, after))


_AT = attrgetter("at")


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of credentials written openly in a text."""
    for m in ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= MIN_VALUE:
            yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if m.end() - m.start() >= MIN_ACCESS:
                yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with all matches decoded in place."""
    text, pieces, last, size = [], [], 0, 0

    def keep(until: int) -> int:
        """Copy the characters up to the next match."""
        text.append(layer.text[last:until])
        if until > last:
            pieces.extend(p._replace(at=p.at - last + size) for p in layer.within(last, until))
        return size + until - last

    for m in pattern.finditer(layer.text):
        new = decode(m)
        if new is None:
            continue
        size = keep(m.start())
        text.append(new)
        pieces.append(Piece(size, *layer.span(m.start(), m.end())))
        size += len(new)
        last = m.end()
    if not text:
        return None
    keep(len(layer.text))
    return Layer("".join(text), pieces)


def _percent(m: re.Match) -> str:
    return bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace")


def _escape(m: re.Match) -> str | None:
    code = int(m[1] or m[2] or m[3], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _unpack(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """Compressed data piece by piece, with the number of bytes read so far; damaged data ends early."""
    stream = zlib.decompressobj(47)
    for at in range(0, len(data), PIECE_BYTES):
        rest = data[at:at + PIECE_BYTES]
        until, piece = at + len(rest), None
        while rest or piece:
            try:
                piece = stream.decompress(rest, PIECE_BYTES)
            except zlib.error:
                return
            rest = stream.unconsumed_tail
            yield piece, until - len(rest) - len(stream.unused_data)
            if stream.eof:
                return


def _unpacked_texts(data: memoryview) -> Iterator[str]:
    """The text in compressed data, in parts that cut no credential and no code."""
    decoder, held = codecs.getincrementaldecoder("utf-8")("replace"), ""
    parts, size = [], 0
    for piece, _ in _unpack(data):
        # The last characters may be a place to cut, now that it shows what follows them.
        text = held[-2:] + decoder.decode(piece)
        held = held[:-2]
        end = m.end() if GAP.search(text) and (m := WHOLE_PART.match(text)) else 0
        if end:
            yield "".join([*parts, held, text[:end]])
            parts, size, held = [], 0, text[end:]
            continue
        parts.append(held)
        size += len(held)
        held = text
        if size > MAX_RUN:
            run = "".join([*parts, held])
            yield run
            parts, size, held = [], 0, run[-OVERLAP:]
    if text := "".join([*parts, held]) + decoder.decode(b"", True):
        yield text


def _decoded(layer: Layer, lines: list[tuple[int, int]], padded_end: int, packed: bool = True) -> Iterator[Layer]:
    """Texts in base64 that runs over some lines, given as (start, end) in the layer.

    The code may start anywhere, so all four alignments are decoded and every
    readable or compressed stretch counts.  A character comes from the lines
    that encode it, and from all lines of its stream if it was compressed.
    """
    code = "".join(layer.text[a:b] for a, b in lines).translate(ONE_ALPHABET)
    edges = list(accumulate((b - a for a, b in lines), initial=0))
    # A short word after the last line end belongs to the code only if it completes it.
    loose = (len(lines) > 1 and edges[-1] - edges[-2] < 12 and padded_end == lines[-1][1]
             and layer.text[padded_end:padded_end + 1] not in ("", "\r", "\n"))

    def place(first: int, last: int, i: int, j: int) -> tuple[int, int]:
        """Span of the lines that hold characters i to j of the code, within its characters first to last."""
        m, n = bisect_right(edges, i) - 1, bisect_right(edges, j - 1) - 1
        start = lines[m][0] + max(first - edges[m], 0)
        end = lines[n][0] + min(last, edges[n + 1]) - edges[n]
        return layer.span(start, padded_end if end == lines[-1][1] else end)

    for shift in range(4):
        size = edges[-2] if loose and (len(code) - shift) % 4 else len(code)
        part = code[shift:size]
        part = part[:-1] if len(part) % 4 == 1 else part
        data = binascii.a2b_base64(part + "=" * (-len(part) % 4))

        def code_end(n: int) -> int:
            return size if n == len(data) else shift + -(-n * 4 // 3)

        at = 0
        while packed and (m := PACKED.search(data, at)):
            stream, used = memoryview(data)[m.start():], 0
            for _, used in _unpack(stream):
                pass
            at = m.start() + max(used, 1)
            if used:
                first, last = shift + m.start() * 4 // 3, code_end(at)
                start, end = place(first, last, first, last)
                for text in _unpacked_texts(stream):
                    yield Layer(text, [Piece(0, start, end)])
        for m in READABLE.finditer(data):
            start, end = m.span()
            if start or shift:
                # Readable by chance before a separator: the code starts after it.
                for i in (6, 3):
                    if code[shift + (start + i) // 3 * 4 - 1] in "+/":
                        start = (start + i) // 3 * 3
                        break
            first, last = shift + start * 4 // 3, code_end(end)
            edge = edges[bisect_right(edges, last - 1) - 1]
            if first < edge and last < size and last not in edges and (last - edge) * 3 < CHANCE_BYTES * 4:
                last, end = edge, (edge - shift) * 3 // 4
            text = data[start:end].decode("utf-8", "replace")
            if len(lines) == 1:
                yield Layer(text, [Piece(0, *place(first, last, first, last))])
                continue
            pieces, n = [], start
            for i, c in enumerate(text):
                width = len(c.encode())
                new = place(first, last, shift + n * 4 // 3, min(last, shift + -(-(n + width) * 4 // 3)))
                if not pieces or new != pieces[-1][1:]:
                    pieces.append(Piece(i, *new))
                n += width
            yield Layer(text, pieces)


def _inside(layer: Layer) -> Iterator[Layer]:
    """What one unwrapping of the layer gives."""
    if "%" in layer.text and (new := _replaced(layer, PERCENT, _percent)):
        yield new
    if "\\" in layer.text and (new := _replaced(layer, ESCAPE, _escape)):
        yield new
    for m in BASE64.finditer(layer.text):
        end = m.start() + len(m[0].rstrip("="))
        breaks = [w.span() for w in WRAP.finditer(layer.text, m.start(), end)]
        lines = list(zip([m.start(), *(b for _, b in breaks)], [*(a for a, _ in breaks), end]))
        if len(lines) > 1:
            # Each line may also be a code of its own; compressed data is found in the joined lines.
            for line in lines:
                if line[1] - line[0] >= MIN_CODE:
                    yield from _decoded(layer, [line], m.end() if line[1] == end else line[1], packed=False)
        if sum(b - a for a, b in lines) >= MIN_CODE:
            yield from _decoded(layer, lines, m.end())


def _joined(spans) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def _without_joins(text: str, spans: set) -> set:
    """The spans without those over several lines that all have spans of their own."""
    kept = set()
    for kind in KINDS:
        own = sorted((a, b) for k, a, b in spans if k == kind)
        for i, (start, end) in enumerate(own):
            last, j = start, bisect_left(own, (start, 0)) if "\n" in text[start:end] else len(own)
            while j < len(own) and own[j][0] < end:
                a, b = own[j]
                if b <= end and (a, b) != (start, end):
                    if text[last:a].strip(" \t\r\n>"):
                        break
                    last = max(last, b)
                j += 1
            if last < end:
                kept.add((kind, start, end))
    return kept


def find_spans(text: str) -> tuple[list, set]:
    """Spans found openly, and all spans including those from decoded layers."""
    base = list(scan(text))
    # One layer at each depth is open at a time.
    spans, seen, work = set(base), set(), [_inside(Layer(text, [Piece(0, 0, None)]))]
    while work:
        if (new := next(work[-1], None)) is None:
            work.pop()
            continue
        key = hashlib.sha256(new.text.encode("utf-8", "surrogatepass")).digest(), *new.span(0, len(new.text))
        if key not in seen:
            seen.add(key)
            spans.update((kind, *new.span(a, b)) for kind, a, b in scan(new.text))
            work.append(_inside(new))
    return base, _without_joins(text, spans - set(base)) | set(base)


def blank(text: str, spans) -> str:
    """The text with every span replaced by a fixed mark; touching spans become one."""
    parts, last = [], 0
    for _, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            parts += [text[last:start], BLANK]
        last = max(last, end)
    return "".join(parts) + text[last:]


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            base, spans = find_spans(text)
            rows.append((*(sum(k == kind for k, _, _ in base) for kind in KINDS),
                         hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans),
                         blank(text, spans) if spans else None))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, [pa.int64()] * 3 + [pa.string()] * 3)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                         names=["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "blanked"])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Credentials of every text, with their places in code points.

    Returns one row per row of `docs`: id; the number of openly written
    assignments, access keys and long hexadecimal values; base_sha256, the
    digest of their spans; spans, which adds those found in decoded layers;
    and blanked, the text without them (NULL when there are none).  A NULL or
    empty text has no spans.  Other columns are ignored.
    """
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_scan_batches, f"id {docs.schema[id_column].dataType.simpleString()}, n_assign long, "
                                       "n_access long, n_hex long, base_sha256 string, spans string, blanked string")
            .withColumnRenamed("id", id_column))

"""Credentials in whole texts, also inside encoded layers.

A worklist starts with the text itself. Each layer is scanned, and every part
of it that is percent-encoded, written as Unicode escapes, base64 or a
compressed stream is decoded and put on the list as a layer of its own, until
nothing new appears. A layer that was seen before at the same place of the
text is not scanned again, so encodings that yield themselves end. Every layer
can tell which characters of the text a part of it came from. What a compressed
stream holds is read in pieces, so that a small one that grows very large needs
no more memory than others.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.llm.batches import bounded, map_batches

KINDS = ("assign", "access", "hex")
SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType(), False),
            T.StructField("start", T.IntegerType(), False),
            T.StructField("end", T.IntegerType(), False),
            T.StructField("depth", T.IntegerType(), False),
        ]
    ),
    False,
)

KEYWORD = re.compile("password|passwd|secret|token|api_?key", re.I | re.A)
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A
)
# A maximal run fails as a whole, so the least length can stand in the pattern.
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
LEAST_VALUE = 6

PERCENT = re.compile("(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
# Lines of wrapped base64 are one run. A run may also hold what stands around
# the code, such as the rest of a path.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
CODE = re.compile("[A-Za-z0-9+/_-]+")
PLAIN_CODE = str.maketrans("-_", "+/")
# How gzip and zlib streams begin in base64.
STREAM = re.compile("H4sI|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]")
# Characters of UTF-8 text without control characters; no credential, plain or
# encoded, is shorter than 12.
READABLE = re.compile(
    rb"(?:[\t-\r -~]|[\xc2-\xdf][\x80-\xbf]|(?:\xe0[\xa0-\xbf]|\xed[\x80-\x9f]|[\xe1-\xec\xee\xef][\x80-\xbf])[\x80-\xbf]"
    rb"|(?:\xf0[\x90-\xbf]|\xf4[\x80-\x8f]|[\xf1-\xf3][\x80-\xbf])[\x80-\xbf]{2}){12,}+"
)
# Bytes of a compressed stream's content that are scanned at once.
PIECE = 8_000_000
# A piece ends where neither a code nor a key and its value can go on.
BREAK = re.compile(rb"[^A-Za-z0-9+/_=.:'\"%\\\s-]")
# From a stretch of a layer to the stretch of the outer layer that it came from.
Origin = Callable[[int, int], tuple[int, int]]


def scan(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in one layer, leftmost and without overlap per kind."""
    found = []
    if KEYWORD.search(text):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def readable(data: bytes) -> Iterator[tuple[str, Sequence[int]]]:
    """The stretches of text in ``data``, with the bytes at which their
    characters begin and the last one ends."""
    for m in READABLE.finditer(data):
        text = m[0].decode()
        if len(text) == len(m[0]):
            yield text, range(m.start(), m.end() + 1)
        else:
            begins = np.frombuffer(m[0], np.uint8) & 0xC0 != 0x80
            yield text, np.append(np.flatnonzero(begins), len(m[0])) + m.start()


def pieces(data: memoryview) -> Iterator[bytes]:
    """What the gzip or zlib stream at the start of ``data`` holds. A credential
    lies whole in one of the pieces; nothing comes from what is no stream."""
    stream, piece = zlib.decompressobj(wbits=47), b""
    while data:
        try:
            piece += stream.decompress(data, PIECE)
        except zlib.error:
            return
        data = stream.unconsumed_tail
        if data and len(piece) >= PIECE:
            for last in BREAK.finditer(piece, len(piece) // 2):
                yield piece[: last.end()]
                piece = piece[last.end() :]
                break
    yield piece


def stream_size(data: memoryview) -> int:
    """The length of the gzip or zlib stream at the start of ``data``, 0 if there is none."""
    stream, rest = zlib.decompressobj(wbits=47), data
    try:
        while rest:
            stream.decompress(rest, PIECE)
            rest = stream.unconsumed_tail
    except zlib.error:
        return 0
    return len(data) - len(stream.unused_data)


def decoded_runs(text: str, pattern: re.Pattern, decode: Callable[[str], str]) -> tuple[str, Origin]:
    """The layer with its runs of ``pattern`` decoded. All else stays and keeps
    its place: a keyword may stand before an encoded value."""
    out, done, at = [], 0, 0
    # Where each stretch begins in the new layer and in the old one, by turns
    # one that stays and one that is decoded.
    begins, sources = array("q"), array("q")
    for m in pattern.finditer(text):
        inner = decode(m[0])
        out += [text[at : m.start()], inner]
        begins.extend((done, done + m.start() - at))
        sources.extend((at, m.start()))
        done, at = begins[-1] + len(inner), m.end()
    begins.append(done)
    sources.append(at)

    def origin(start: int, end: int) -> tuple[int, int]:
        first, last = (bisect_right(begins, i) - 1 for i in (start, end - 1))
        left = sources[first] if first % 2 else sources[first] + start - begins[first]
        return left, sources[last + 1] if last % 2 else sources[last] + end - begins[last]

    return "".join([*out, text[at:]]), origin


def from_percent(run: str) -> str:
    return unquote_to_bytes(run).decode("utf-8", "replace")


def from_escapes(run: str) -> str:
    return b"".join(int(x, 16).to_bytes(2, "big") for x in run.split("\\u")[1:]).decode("utf-16-be", "replace")


def layers(text: str) -> Iterator[tuple[str, Origin]]:
    """Decoded parts of one layer, with the places in it that they came from."""
    for mark, pattern, decode in (("%", PERCENT, from_percent), ("\\u", ESCAPE, from_escapes)):
        if mark in text and pattern.search(text):
            yield decoded_runs(text, pattern, decode)
    for m in BASE64.finditer(text):
        yield from base64_layers(m)


def base64_layers(run: re.Match) -> Iterator[tuple[str, Origin]]:
    """What a run of base64 characters holds. Code may begin anywhere in it, so
    all four ways to cut it into groups of four are read."""
    parts = [(run.start() + m.start(), run.start() + m.end()) for m in CODE.finditer(run[0])]
    code = "".join(run.string[a:b] for a, b in parts).translate(PLAIN_CODE)
    at = range(*parts[0]) if len(parts) == 1 else np.concatenate([np.arange(a, b) for a, b in parts])
    read = []
    for shift in range(4):
        part = code[shift:]
        part = part[:-1] if len(part) % 4 == 1 else part
        read.append(base64.b64decode(part + "=" * (-len(part) % 4)))
        for inner, borders in readable(read[shift]):

            def origin(start: int, end: int, shift: int = shift, borders: Sequence[int] = borders) -> tuple[int, int]:
                # Three bytes came from four characters of the code.
                last = shift + (int(borders[end]) - 1) * 4 // 3 + 1
                return int(at[shift + int(borders[start]) * 4 // 3]), int(at[min(last, len(at) - 1)]) + 1

            yield inner, origin
    for m in STREAM.finditer(code):
        data = memoryview(read[m.start() % 4])[m.start() // 4 * 3 :]
        if size := stream_size(data):
            end = m.start() + -(-size * 4 // 3)
            span = int(at[m.start()]), int(at[end - 1]) + 1 if end < len(at) else run.end()
            for piece in pieces(data):
                for inner, _ in readable(piece):
                    yield inner, lambda start, end, span=span: span


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """Spans (kind, start, end, depth) of a whole text in code points, end
    exclusive; depth is the number of layers opened. A credential that several
    layers show at one place is reported once, at its least depth."""
    found = {(k, a, b): 0 for k, a, b in scan(text)}
    work, seen = deque([(text, None, 0)]), {(text, 0, len(text))}
    while work:
        layer, outer, depth = work.popleft()
        for inner, own in layers(layer):
            if not inner:
                continue
            origin = own if outer is None else lambda start, end, own=own, outer=outer: outer(*own(start, end))
            # Copies of an encoded part are layers of their own.
            if (source := (inner, *origin(0, len(inner)))) in seen:
                continue
            seen.add(source)
            for kind, a, b in scan(inner):
                found.setdefault((kind, *origin(a, b)), depth + 1)
            work.append((inner, origin, depth + 1))
    return sorted(((k, a, b, d) for (k, a, b), d in found.items()), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def with_secrets(df: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Add the column ``spans``: the credentials of each whole text, by start.

    - ``assign``: a value of 6 or more characters given to a password, secret, token or API key
    - ``access``: an access key id of 20 or more characters
    - ``hex``: 24 or more lower-case hexadecimal digits

    A null or empty text has none. Rows are independent of each other, so
    repeated rows repeat their result. An existing column ``spans`` is replaced.
    """
    rest = df.drop(spans)
    place = rest.columns.index(text)
    schema = T.StructType([*rest.schema.fields, T.StructField(spans, SPANS, False)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, place):
            rows = [
                [dict(zip(("kind", "start", "end", "depth"), s)) for s in find_secrets(t or "")]
                for t in batch.column(place).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, type=kind)], names=schema.names)

    return map_batches(rest, find, schema)


def mask_secrets(df: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every credential in ``text`` by ``mask``; all else stays as it
    is. Overlapping spans are masked together. A null text stays null."""
    place = df.columns.index(text)

    def masked(value: str | None) -> str | None:
        if value is None:
            return None
        out, at = [], 0
        for _, start, end, _ in find_secrets(value):
            if start >= at:
                out += [value[at:start], mask]
            at = max(at, end)
        return "".join([*out, value[at:]]) if out else value

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, place):
            texts = pa.array([masked(t) for t in batch.column(place).to_pylist()], type=batch.column(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return map_batches(df, replace, df.schema)

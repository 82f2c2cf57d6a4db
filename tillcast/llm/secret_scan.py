"""Finds secrets in texts, also inside encoded and compressed parts of them.

A text is the first layer. Parts of a layer that decode to further text (URL
escapes, Unicode escapes, base64, and compressed bytes within base64) become
layers of their own, until none is left to unwrap. Each distinct layer is
unwrapped and scanned once, and what is found there is reported at all places
of the original text that it came from.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from hashlib import blake2b
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.words import with_text
from tillcast.session import ship_code

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
#: One of these is in every text, in lower case, with an assignment.
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

ESCAPED = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
#: Characters that can end an escape.
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
#: Escapes within escapes that are decoded one layer at a time; deeper ones are decoded at once.
STEPS = 6
#: Lines of base64; a short last one has its line to itself, as words of a sentence have not.
BASE64 = re.compile(
    r"[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\t\x20>]*+[A-Za-z0-9+/_-]{16,}+)*+"
    r"(?:\r?\n[\t\x20>]*+[A-Za-z0-9+/_-]++(?!=*[\t\x20]+[^\s]))?={0,2}"
)
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
COMPRESSED = ((b"\x1f\x8b", 31), (b"\x78\x01", 15), (b"\x78\x5e", 15), (b"\x78\x9c", 15), (b"\x78\xda", 15))
WIDE = re.compile(rb"(?:[^\0]\0){4,}")
#: Bytes that come out of a stream at once, that a block of them has, and that two blocks share.
CHUNK, BLOCK, OVERLAP = 1 << 16, 1 << 22, 1 << 16
#: What an encoded part may consist of, with its line breaks.
ENCODED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\ \t\r\n>"
#: Kind of a part that could not be read whole.
OVERSIZED = "oversized"

Span = tuple[str, int, int]
Place = Callable[[int, int], tuple[int, int]]


def found(text: str) -> Iterator[Span]:
    """Secrets of one layer; a match that is too short is passed over."""
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        for match in ASSIGNED.finditer(text):
            if match.end(2) - match.start(2) >= 6:
                yield "assign", match.start(), match.end()
    if "AKIA" in text:
        for match in ACCESS.finditer(text):
            if match.end() - match.start() >= 20:
                yield "access", match.start(), match.end()
    for match in HEX.finditer(text):
        yield "hex", match.start(), match.end()


def decompressor(start: bytes):
    """What unpacks a stream that begins with ``start``, or None if it is not compressed."""
    for mark, window in COMPRESSED:
        if start.startswith(mark):
            return zlib.decompressobj(window)
    if start.startswith(b"BZh"):
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if start.startswith(b"\xfd7zXZ") else None


def unpacked(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """``chunks`` decompressed as far as they can be read, with streams that
    follow one another. Little goes in at once, so that little comes out."""
    stream, held = None, b""
    for piece in (chunk[at : at + 1024] for chunk in chunks for at in range(0, len(chunk), 1024)):
        held += piece
        while len(held) >= 6 or (held and stream):  # the longest mark has six bytes
            stream = stream or decompressor(held)
            if stream is None:
                return
            try:
                if hasattr(stream, "needs_input"):
                    yield stream.decompress(held, CHUNK)
                    while not (stream.eof or stream.needs_input):
                        yield stream.decompress(b"", CHUNK)
                else:
                    yield stream.decompress(held)
            except (zlib.error, OSError, lzma.LZMAError):
                return
            stream, held = (None, stream.unused_data) if stream.eof else (stream, b"")


def in_blocks(chunks: Iterator[bytes], most: int) -> Iterator[bytes | None]:
    """``chunks`` in blocks. Each starts with the end of the one before, from
    where an encoded part may have begun. None stands where such a part is
    longer than ``most`` bytes and had to be cut."""
    held, fresh, size = bytearray(), False, min(BLOCK, most)
    for chunk in chunks:
        held += chunk
        fresh = fresh or bool(chunk)
        if len(held) < size:
            continue
        kept = min(len(held.rstrip(ENCODED)), len(held) - min(OVERLAP, len(held) // 2))
        if kept < len(held) // 2:
            if len(held) < most:
                size = min(2 * len(held), most)
                continue
            yield None
            kept = len(held) - min(OVERLAP, len(held) // 2)
        yield bytes(held)
        del held[:kept]
        fresh, size = False, max(min(BLOCK, most), 2 * len(held))
    if fresh:
        yield bytes(held)


def as_text(data: bytes) -> str:
    """``data`` with a character for each byte, whatever it holds: all that is
    looked for is ASCII. Where every second byte is zero, as in UTF-16, the
    zeros are left out."""
    if b"\0" in data:
        data = WIDE.sub(lambda run: run[0][::2], data)
    return data.decode("latin-1")


def from_percent(run: str) -> str:
    return unquote_to_bytes(run).decode(errors="replace")


def from_escapes(run: str) -> str:
    codes = (int(a or b, 16) for a, b in re.findall(r"\\u(....)|\\x(..)", run))
    return b"".join(code.to_bytes(2, "big") for code in codes).decode("utf-16-be", errors="replace")


def unescaped(text: str, escapes: re.Pattern, decode: Callable[[str], str]) -> tuple[str, Place]:
    """``text`` with its escapes decoded, and what maps spans there back to it."""
    parts, starts, sources = [], [0], [(0, None)]
    done = length = 0
    for match in escapes.finditer(text):
        plain, decoded = text[done : match.start()], decode(match[0])
        parts += [plain, decoded]
        starts += [length + len(plain), length + len(plain) + len(decoded)]
        sources += [match.span(), (match.end(), None)]  # an escape; the characters after it
        length, done = starts[-1], match.end()

    def place(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        low, escape_end = sources[first]
        start = low if escape_end else low + start - starts[first]
        low, escape_end = sources[last]
        return start, escape_end or low + end - starts[last]

    return "".join([*parts, text[done:]]), place


def escape_at_end(out: list[str]) -> int:
    """Length of the escape that ``out`` ends with, or 0."""
    for mark, digits in (("%", 2), ("\\x", 2), ("\\u", 4)):
        length = len(mark) + digits
        if "".join(out[-length:-digits]) == mark and HEX_DIGITS.issuperset(out[-digits:]):
            return length
    return 0


def unfolded(text: str) -> tuple[str, Place]:
    """``text`` with its escapes decoded, and those that come out of them, in
    one pass, and what maps spans there back to it."""
    out, starts, ends = [], [], []
    for at, char in enumerate(text):
        out.append(char)
        starts.append(at)
        ends.append(at + 1)
        while out[-1] in HEX_DIGITS and (length := escape_at_end(out)):
            code = int("".join(out[-length:]).lstrip("%\\xu"), 16)
            start = starts[-length]
            del out[-length:], starts[-length:], ends[-length:]
            out.append("\ufffd" if 0xD800 <= code < 0xE000 else chr(code))
            starts.append(start)
            ends.append(at + 1)
    return "".join(out), lambda start, end: (starts[start], ends[end - 1])


def base64_blocks(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    """Runs of base64 and their spans: each line by itself, and lines of one
    width joined with the shorter one after them. As text may stand before the
    first line, a narrower first line is also joined with those that follow."""
    for match in BASE64.finditer(text):
        lines = list(LINE.finditer(text, *match.span()))
        widths = [len(line[0]) for line in lines]
        first = 0
        while first < len(lines):
            last = first
            while last + 1 < len(lines) and widths[last + 1] == widths[first]:
                last += 1
            if last + 1 < len(lines) and widths[last + 1] < widths[first]:
                last += 1
            span = lines[first].start(), lines[last].end()
            if last > first:
                yield "".join(line[0] for line in lines[first : last + 1]), span
            if first == 1 and widths[0] < widths[1]:
                yield "".join(line[0] for line in lines[: last + 1]), (lines[0].start(), span[1])
            for line in lines[first : last + 1]:
                if len(line[0]) >= 16:
                    yield line[0], span
            # A shorter last line may itself be the first of a narrower block.
            first = last if last > first and widths[last] < widths[first] else last + 1


def unescaped_layers(text: str, steps: int) -> Iterator[tuple[str, Place]]:
    """``text`` without its escapes, and what maps spans there to those of
    ``text``. After ``STEPS`` such ``steps`` all that is left is decoded at once,
    so that the work grows with a text's length and not with its depth."""
    percent = "%" in text and ESCAPED.search(text)
    unicode = ("\\u" in text or "\\x" in text) and UNICODE.search(text)
    if steps >= STEPS:
        if percent or unicode:
            yield unfolded(text)
        return
    if percent:
        yield unescaped(text, ESCAPED, from_percent)
    if unicode:
        yield unescaped(text, UNICODE, from_escapes)


def texts_of(run: str, most: int) -> Iterator[str | None]:
    """What a run of base64 holds, as it is and unpacked as often as it was
    compressed, in blocks; None for a part that is too large for one."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    run = run[: len(run) - (len(run) % 4 == 1)]  # one character alone holds no byte
    data = base64.b64decode(run + "=" * (-len(run) % 4))
    yield as_text(data)
    start, starts = data[:CHUNK], set()
    while start not in starts and decompressor(start):  # a stream can unpack to itself
        starts.add(start)
        chunks, start = iter([data]), b""
        for _ in starts:
            chunks = unpacked(chunks)
        for block in in_blocks(chunks, most):
            start = start or (block or b"")[:CHUNK]
            yield None if block is None else as_text(block)


def texts_within(text: str, steps: int, most: int) -> Iterator[tuple[str | None, int]]:
    """The layers right within ``text``, and how often escapes were decoded since the last base64."""
    for layer, _ in unescaped_layers(text, steps):
        yield layer, steps + 1
    for run, _ in base64_blocks(text):
        yield from ((layer, 0) for layer in texts_of(run, most))


def kinds_in(run: str, most: int) -> set[str]:
    """Kinds of secrets in all layers of a run of base64. One layer of each
    depth is held at a time, and of those done only digests."""
    kinds, done = set(), set()
    left = [((layer, 0) for layer in texts_of(run, most))]
    while left:
        text, steps = next(left[-1], ("", 0))
        if text is None:
            kinds.add(OVERSIZED)
        elif text:
            kinds.update(kind for kind, _, _ in found(text))
            if "%" in text or "\\" in text or BASE64.search(text):
                digest = blake2b(text.encode()).digest()
                if digest not in done:
                    done.add(digest)
                    left.append(texts_within(text, steps, most))
        else:
            left.pop()
    return kinds


def scan(text: str, most: int) -> tuple[list[Span], list[Span], bool]:
    """Spans found in ``text`` itself, spans found in inner layers, and whether
    some part was too large to read whole; such a part has a span too."""
    base = set(found(text))
    parts: dict[str, set[str]] = {}

    def spans_in(layer: str) -> set[Span]:
        """A secret in an encoded part stands for the whole part."""
        spans = set(found(layer))
        for run, span in base64_blocks(layer):
            if run not in parts:
                parts[run] = kinds_in(run, most)
            spans.update((kind, *span) for kind in parts[run])
        return spans

    # By layer: its spans, and the layers that hold it with what maps spans there.
    spans, uses, known = [spans_in(text)], [[]], {text: 0}
    left = deque([(text, 0)])
    while left:
        layer, steps = left.popleft()
        for decoded, place in unescaped_layers(layer, steps):
            if decoded not in known:
                known[decoded] = len(spans)
                spans.append(spans_in(decoded))
                uses.append([])
                left.append((decoded, steps + 1))
            uses[known[decoded]].append((known[layer], place))
    rising = [(layer, span) for layer, own in enumerate(spans) for span in own]
    while rising:
        layer, (kind, start, end) = rising.pop()
        for outer, place in uses[layer]:
            span = (kind, *place(start, end))
            if span not in spans[outer]:
                spans[outer].add(span)
                rising.append((outer, span))
    return list(base), list(spans[0] - base), any(OVERSIZED in kinds for kinds in parts.values())


def in_order(spans: list[Span]) -> list[dict]:
    spans = sorted(spans, key=lambda s: (s[1], (*KINDS, OVERSIZED).index(s[0]), s[2]))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]


def secrets(docs: DataFrame, most_unpacked: int = 1 << 25) -> DataFrame:
    """``(doc_id, text, plain, decoded, oversized)`` for each row of ``docs``.

    ``plain`` lists the spans ``(kind, start, end)`` found in the text itself,
    ``decoded`` those found only in layers within it; both count characters,
    end exclusive. Compressed parts are read in blocks, whatever their size. One
    that holds a further encoded part of more than ``most_unpacked`` bytes is a
    span of the kind ``oversized``, as is its row, since that part is read in pieces.
    Every row has a result; null and empty texts hold nothing.
    """
    ship_code()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    names = ["doc_id", "text", "plain", "decoded", "oversized"]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            results = [scan(text.decode(errors="replace"), most_unpacked) for text in texts.to_pylist()]
            plain = pa.array([in_order(r[0]) for r in results], span)
            decoded = pa.array([in_order(r[1]) for r in results], span)
            oversized = pa.array([r[2] for r in results], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts.cast(pa.string()), plain, decoded, oversized], names=names
            )

    spans = "array<struct<kind: string, start: long, end: long>>"
    return with_text(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(
        scanned, f"doc_id long, text string, plain {spans}, decoded {spans}, oversized boolean"
    )


def masked(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each span; overlapping spans count as one."""

    def step(done: Column, span: Column) -> Column:
        between = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        added = F.when(span["start"] >= done["at"], F.concat(done["out"], between, F.lit(mark))).otherwise(done["out"])
        return F.struct(added.alias("out"), F.greatest(done["at"], span["end"].cast("int")).alias("at"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    done = F.aggregate(ordered, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step)
    return F.concat(done["out"], F.substr(text, done["at"] + 1))

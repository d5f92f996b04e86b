"""Turn documents into fill-in-the-middle examples.

A text is cut at two places into prefix, middle and suffix, which are put in
another order behind markers, so that a model learns to fill a gap. Places are
counted in characters, while texts are stored as bytes. Corpora repeat
themselves, so texts are split into chunks whose ends depend on their content
only, and what is known of a chunk is kept: its number of characters, whether
it holds a marker, and its first and last bytes for markers across chunks. Sums
over chunks then lead to the one chunk that holds a cut.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.text import BYTE_CODES, column_bytes, in_parts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Orders of the parts: as they are, prefix first, suffix first.
PLAIN, PSM, SPM = "plain", "psm", "spm"

#: Bytes of a chunk. It ends where the rolling hash of 16 bytes ends in nine zeros.
SHORTEST, LONGEST, _ZEROS = 256, 1 << 13, (1 << 9) - 1
#: Bytes of chunks that a task keeps before it starts afresh.
CACHE_BYTES = 1 << 26

_BLOCK = 1 << 20
_TABLE = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)


def chunk_places(data: np.ndarray) -> list[int]:
    """Places after which the rolling hash lets a chunk end, in order."""
    found = []
    for at in range(0, len(data), _BLOCK):
        begin = max(0, at - 15)
        rolling, factor = _TABLE[data[begin : at + _BLOCK]], 0x9E3779B1
        for step in (1, 2, 4, 8):  # hashes of 2, 4, 8 and 16 bytes
            before = rolling[:-step] * np.uint32(factor)
            rolling[step:] += before
            factor = factor * factor % (1 << 32)
        places = np.flatnonzero(((rolling >> np.uint32(16)) & np.uint32(_ZEROS)) == 0) + begin + 1
        found.append(places[places > at])
    return np.concatenate(found).tolist() if found else []


def chunk_ends(places: list[int], start: int, end: int) -> list[int]:
    """Ends of the chunks of the text that lies from ``start`` to ``end``."""
    ends = []
    while start < end:
        k = bisect_left(places, start + SHORTEST)
        start = min(places[k] if k < len(places) else end, start + LONGEST, end)
        ends.append(start)
    return ends


def _characters(data: bytes) -> np.ndarray:
    """Where characters start."""
    return np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)


def _marked(data: bytes) -> bool:
    return PREFIX in data or SUFFIX in data or MIDDLE in data


class ChunkCache:
    """Number of characters, marker, first and last two bytes of each chunk, looked up by its whole content."""

    def __init__(self, most: int = CACHE_BYTES):
        self.known, self.held, self.most = {}, 0, most

    def summary(self, chunk: bytes) -> tuple[int, bool, bytes, bytes]:
        found = self.known.get(chunk)
        if found is None:
            if self.held > self.most:
                self.known, self.held = {}, 0
            found = self.known[chunk] = len(_characters(chunk)), _marked(chunk), chunk[:2], chunk[-2:]
            self.held += len(chunk)
        return found


class ChunkedText:
    """A text as chunks: ``n`` characters, whether it holds a marker, and the byte at which a character starts."""

    def __init__(self, text: bytes, ends: list[int], cache: ChunkCache):
        self.text, self.starts = text, [0, *ends]
        parts = [cache.summary(text[a:b]) for a, b in zip(self.starts, ends)]
        self.before = [0, *accumulate(p[0] for p in parts)]
        self.n = self.before[-1]
        self.marked = any(p[1] for p in parts) or any(_marked(a[3] + b[2]) for a, b in zip(parts, parts[1:]))

    def byte_of(self, character: int) -> int:
        if character >= self.n:
            return len(self.text)
        k = bisect_right(self.before, character) - 1
        chunk = self.text[self.starts[k] : self.starts[k + 1]]
        return self.starts[k] + int(_characters(chunk)[character - self.before[k]])


def _rearrange(seed: int, plain_percent: int, spm_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def example(key: str, text: ChunkedText) -> tuple:
        digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
        one, two, rearranged, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        if not text.n or text.marked or rearranged % 100 >= 100 - plain_percent:
            return text.n, PLAIN, None, None, text.text
        first, last = sorted((one % (text.n + 1), two % (text.n + 1)))
        a, b = text.byte_of(first), text.byte_of(last)
        prefix, middle, suffix = PREFIX + text.text[:a], MIDDLE + text.text[a:b], SUFFIX + text.text[b:]
        if order % 100 < spm_percent:
            return text.n, SPM, first, last - first, suffix + prefix + middle
        return text.n, PSM, first, last - first, prefix + suffix + middle

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        for batch in in_parts(batches):
            texts = column_bytes(batch.column(1))
            places, rows = chunk_places(texts.data), []
            for i, key in enumerate(batch.column(0).to_pylist()):
                start, end = int(texts.starts[i]), int(texts.ends[i])
                text = ChunkedText(texts.text(i), [e - start for e in chunk_ends(places, start, end)], cache)
                rows.append(example("" if key is None else str(key), text))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            columns[-1] = columns[-1].view(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return rearrange


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
) -> DataFrame:
    """Per document: id, n (characters), form, prefix_chars, middle_chars and output.

    About ``plain_percent`` of the texts stay as they are (form ``plain``), and
    so do empty texts and those that hold a marker; their part sizes are NULL.
    Of the others about ``spm_percent`` have the suffix first (``spm``), the
    rest the prefix (``psm``). Cuts and forms depend on seed, id and length
    only, so a repeated run gives the same examples. NULL counts as an empty
    text and a NULL id as an empty one. Rows that repeat an id are each turned;
    other columns are ignored; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return named.mapInArrow(_rearrange(seed, plain_percent, spm_percent), schema).withColumnRenamed("id", id_col)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text from which an example was made."""
    parts = F.split(output, "<[PSM]>")
    whole = {PSM: (1, 3, 2), SPM: (2, 3, 1)}
    text = F.when(F.col(form) == PLAIN, F.col(output))
    for name, order in whole.items():
        text = text.when(F.col(form) == name, F.concat(*[F.get(parts, F.lit(k)) for k in order]))
    return text

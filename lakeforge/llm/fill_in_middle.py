"""Fill-in-middle examples from texts that are stored as seekable compressed frames.

A text is cut into units: a word with the white space before it, or the white
space at the end. It is stored as independent zstandard frames that end between
units, each with the number of units and characters up to its end. To move the
middle of a text to its end, only the frames that hold a cut are decompressed;
all others go into the result as they are, because zstandard frames may follow
one another in any order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.hashing import NOT_BLANK, text_slices, word_spans
from lakeforge.llm.tables import read_documents
from lakeforge.storage import Workspace

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
SEED, SHARE, SUFFIX_FIRST_SHARE = 42, 50, 80

#: Bytes of text that a frame holds at least, unless the text ends before.
FRAME_BYTES = 16_384

STORE = "doc_id long, marked boolean, units array<long>, chars array<long>, frames array<binary>"
EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


def check_markers(markers: Sequence[str]) -> None:
    """Reject markers that text beside them could complete, since the text could not be told apart then."""
    if len(set(markers)) != 3 or not all(markers):
        raise ValueError("three different markers are needed")
    for a in markers:
        for b in markers:
            if a != b and a in b or any(a[-k:] == b[:k] for k in range(1, min(len(a), len(b)))):
                raise ValueError(f"the markers {a!r} and {b!r} can overlap")


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Byte positions at which the units of one text end."""
    _, ends, _ = word_spans(data, np.array([0, len(data)]), NOT_BLANK)
    return ends if not len(data) or len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def count_chars(data: np.ndarray) -> int:
    """Characters of UTF-8 bytes: all bytes but those that continue a character."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def store_texts(docs: DataFrame, path: str, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Write every text as seekable frames to the table at ``path``; NULL counts as empty.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    input row, repeated ones included: ``doc_id``; ``marked``, whether the text
    holds a marker; ``frames``; and ``units`` and ``chars``, the numbers of units
    and characters up to the end of each frame. An empty text has no frames.
    """
    check_markers(markers)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(2)):
                units, chars, frames = [], [], []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    text = data[a:b]
                    ends = unit_ends(text)
                    # The first unit end at or after each multiple of the frame size.
                    wanted = np.arange(FRAME_BYTES, len(text) + FRAME_BYTES, FRAME_BYTES)
                    last = np.unique(np.minimum(np.searchsorted(ends, wanted), len(ends) - 1)) if len(ends) else ends
                    parts = np.split(text, ends[last])[: len(last)]
                    units.append(last + 1)
                    chars.append(np.cumsum([count_chars(p) for p in parts], dtype=np.int64))
                    frames.append([packer.compress(p.tobytes()) for p in parts])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(column.slice(first, end - first) for column in batch.columns[:2]),
                        pa.array(units, pa.list_(pa.int64())),
                        pa.array(chars, pa.list_(pa.int64())),
                        pa.array(frames, pa.list_(pa.binary())),
                    ],
                    ["doc_id", "marked", "units", "chars", "frames"],
                )

    text = F.coalesce("text", F.lit(""))
    marked = text.contains(markers[0]) | text.contains(markers[1]) | text.contains(markers[2])
    rows = docs.select(F.col("doc_id").cast("long"), marked.alias("marked"), text.alias("text"))
    # Frames are compressed already.
    rows.mapInArrow(pack, STORE).write.option("compression", "none").parquet(path)
    return docs.sparkSession.read.parquet(path)


class StoredText:
    """One text's frames, of which only those that hold a cut are decompressed."""

    def __init__(self, units: np.ndarray, chars: np.ndarray, frames: list[bytes], packer, unpacker):
        self.units, self.chars, self.frames = units, chars, frames
        self.packer, self.unpacker = packer, unpacker
        self.opened: dict[int, bytes] = {}

    def frame(self, at: int) -> bytes:
        """The text of one frame."""
        if at not in self.opened:
            self.opened[at] = self.unpacker.decompress(self.frames[at])
        return self.opened[at]

    def seek(self, unit: int) -> tuple[int, int, int]:
        """Frame, byte in the frame and character in the text at which ``unit`` units have passed."""
        if not unit:
            return 0, 0, 0
        at = int(np.searchsorted(self.units, unit))
        before = int(self.units[at - 1]) if at else 0
        data = np.frombuffer(self.frame(at), np.uint8)
        byte = int(unit_ends(data)[unit - before - 1])
        return at, byte, (int(self.chars[at - 1]) if at else 0) + count_chars(data[:byte])

    def between(self, begin: tuple[int, int, int], end: tuple[int, int, int] | None) -> list[bytes]:
        """Frames with exactly the text between two places, up to its end for ``None``."""
        last, stop = (len(self.frames), 0) if end is None else end[:2]
        found = []
        for at in range(begin[0], min(last + 1, len(self.frames))):
            a, b = begin[1] if at == begin[0] else 0, stop if at == last else None
            if a or b is not None:
                part = self.frame(at)[a:b]
                found += [self.packer.compress(part)] if part else []
            else:
                found.append(self.frames[at])
        return found


def fill_in_middle(
    store: DataFrame,
    seed: int = SEED,
    share: int = SHARE,
    suffix_first_share: int = SUFFIX_FIRST_SHARE,
    markers: Sequence[str] = MARKERS,
) -> DataFrame:
    """Move the middle of a share of all texts to their end, for training a model to fill gaps.

    ``store`` comes from :func:`store_texts` with the same markers. Cuts and forms
    depend on ``seed`` and the id alone, so reruns agree; rows that share an id
    are drawn alike, and a NULL id counts as an id without digits. ``share`` percent
    of the texts are cut at two units; of these, ``suffix_first_share`` percent
    take the form ``spm`` (suffix, prefix, middle), the others ``psm``. Empty
    texts and texts that hold a marker stay ``plain``.

    Returns ``doc_id``; ``n``, the number of units; ``form``; ``prefix_chars`` and
    ``middle_chars``, NULL if plain; and ``output``, the new text as zstandard frames
    (see :func:`unpack`).
    """
    check_markers(markers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packer, unpacker = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()
        before_prefix, before_suffix, before_middle = ([packer.compress(m.encode())] for m in markers)
        for whole in batches:
            for lo in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(lo, 500), []
                columns = [batch.column(c) for c in ("doc_id", "marked", "units", "chars", "frames")]
                for doc_id, marked, units, chars, frames in zip(*(c.to_pylist() for c in columns)):
                    name = "" if doc_id is None else doc_id
                    draw = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
                    one, two, plain, order = (int(draw[k : k + 8], 16) for k in range(0, 32, 8))
                    n = units[-1] if units else 0
                    if not n or marked or plain % 100 >= share:
                        rows.append((doc_id, n, "plain", None, None, b"".join(frames)))
                        continue
                    text = StoredText(np.array(units), np.array(chars), frames, packer, unpacker)
                    low, high = (text.seek(u) for u in sorted((one % (n + 1), two % (n + 1))))
                    prefix, middle, suffix = text.between((0, 0, 0), low), text.between(low, high), text.between(high, None)
                    if order % 100 < suffix_first_share:
                        form, parts = "spm", before_suffix + suffix + before_prefix + prefix + before_middle + middle
                    else:
                        form, parts = "psm", before_prefix + prefix + before_suffix + suffix + before_middle + middle
                    rows.append((doc_id, n, form, low[2], high[2] - low[2], b"".join(parts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return store.select("doc_id", "marked", "units", "chars", "frames").mapInArrow(cut, EXAMPLES)


def frame_stream(output: bytes) -> Iterator[bytes]:
    """The bytes of consecutive frames in order, a bounded portion at a time."""
    import zstandard

    reader = zstandard.ZstdDecompressor().stream_reader(output, read_across_frames=True)
    while portion := reader.read(1 << 20):
        yield portion


def unpack(output: bytes) -> str:
    """The text of an example's ``output``."""
    return b"".join(frame_stream(output)).decode()


def restore(text: str, form: str, markers: Sequence[str] = MARKERS) -> str:
    """The original text of an example, from its text and form."""
    if form == "plain":
        return text
    before_prefix, before_suffix, before_middle = markers
    first, second = (before_suffix, before_prefix) if form == "spm" else (before_prefix, before_suffix)
    one, rest = text.removeprefix(first).split(second, 1)
    two, middle = rest.split(before_middle, 1)
    return two + middle + one if form == "spm" else one + middle + two


def example_digests(examples: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Replace ``output`` by the SHA-256 of its text and of the text restored from it."""
    kept = [c for c in examples.columns if c != "output"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, restored = [], []
            for output, form in zip(batch.column("output"), batch.column("form").to_pylist()):
                packed, whole = output.as_py(), hashlib.sha256()
                for portion in frame_stream(packed):
                    whole.update(portion)
                made.append(whole.hexdigest())
                restored.append(
                    made[-1] if form == "plain" else hashlib.sha256(restore(unpack(packed), form, markers).encode()).hexdigest()
                )
            columns = [batch.column(c) for c in kept] + [pa.array(made, pa.string()), pa.array(restored, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "output_sha256", "restored_sha256"])

    fields = ", ".join(f"{c} {examples.schema[c].dataType.simpleString()}" for c in kept)
    return examples.mapInArrow(digest, f"{fields}, output_sha256 string, restored_sha256 string")


def run_fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn half of all documents into fill-in-middle examples and report what each became."""
    store = store_texts(read_documents(spark, source_dir), Workspace(spark, "fill-in-middle").path("store"))
    return example_digests(fill_in_middle(store))

"""Token ids of documents as seekable zstandard files.

A file holds one independent zstandard frame per document (its token ids as
little-endian unsigned 32-bit integers), then two skippable frames that plain
zstandard readers pass over: the document ids, and the seek table of the public
"zstd seekable format" with each frame's compressed size, decompressed size and
checksum (the low 32 bits of XXH64 over the decompressed bytes). A reader finds
a document in the table and decompresses that frame only.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.hashing import BASES, BYTE_VALUES, SpanHasher, text_slices
from lakeforge.llm.tables import read_documents
from lakeforge.llm.workers import worker_cache
from lakeforge.storage import Workspace, write_parquet

SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80
HEADER = np.dtype([("magic", "<u4"), ("size", "<u4")])
ENTRY = np.dtype([("packed", "<u4"), ("raw", "<u4"), ("checksum", "<u4")])
FOOTER = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])

#: Distinct words whose ids a worker keeps between tasks, and places of their table as a power of two.
KEPT_WORDS, TABLE_BITS = 2_000_000, 22

MANIFEST = "part int, file string, documents long, tokens long"


def open_file(path: str, mode: str):
    """A binary stream on any file system that pyarrow knows (local, HDFS, object stores)."""
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    if mode == "write":
        store.create_dir(os.path.dirname(inner), recursive=True)
        return store.open_output_stream(inner, compression=None)
    return store.open_input_file(inner)


#: Kinds of bytes. Apostrophes may belong to a word, so they are neither letters nor punctuation here.
OTHER, WORD, MARK, BLANK = range(4)
KINDS = np.array([
    BLANK if chr(b) in " \t\n\v\f\r" else OTHER if b <= 32 or b >= 127 or chr(b) == "'" else WORD if chr(b).isalnum() else MARK
    for b in range(256)
], np.int8)

#: White space beyond ASCII.
WIDE_BLANK = re.compile(r"[^\S\x00-\x7F]")


def word_starts(data: np.ndarray, kind: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places at which a byte-level tokenizer always begins a new token, the beginnings of texts, and the end.

    These are blanks, what follows a tab or line end, and the borders between letters or
    digits and punctuation. Accented Latin letters count as letters; beside other
    characters beyond ASCII, only white space separates.
    """
    letters = kind.copy()
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7) & (data[:-1] == 0xC3))
    letters[accented] = letters[accented + 1] = WORD
    before, after = letters[:-1], letters[1:]
    begins = np.append(kind == BLANK, True)
    begins[1:-1] |= (before == WORD) & (after == MARK) | (before == MARK) & (after == WORD) | (before == BLANK) & (data[:-1] != 32)
    begins[offsets] = True
    return np.flatnonzero(begins)


class WordEncoder:
    """Encode texts with a tokenizer file, each distinct word once.

    A byte-level tokenizer splits texts at places that :func:`word_starts` knows, and
    the pieces between them can be encoded apart. Texts with white space beside white
    space, or with a special token of the tokenizer, are encoded whole.

    Words are told apart by two 64-bit hashes. One of them names a word's place in a
    table; a word that finds another one there takes the place and is encoded again.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.hashers = [SpanHasher(b) for b in BASES]
        self.forget()

    def forget(self) -> None:
        self.table = np.full(1 << TABLE_BITS, -1, np.int32)
        self.keys = np.zeros((2, 1 << 16), np.uint64)
        self.ids, self.ends, self.whole = np.zeros(1 << 18, np.uint32), np.zeros(1 + (1 << 16), np.int64), np.zeros(1 << 16, bool)
        self.known = 0

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids end to end, and how many each text has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def learn(self, words: list[str], keys: np.ndarray) -> np.ndarray:
        """Encode new words and return their numbers; mark those with white space beyond ASCII."""
        first, last = self.known, self.known + len(words)
        if last > len(self.whole):
            more = max(last, 2 * len(self.whole)) - len(self.whole)
            self.keys, self.ends, self.whole = np.pad(self.keys, ((0, 0), (0, more))), np.pad(self.ends, (0, more)), np.pad(self.whole, (0, more))
        ids, lengths = self.ids_of(words)
        begin = int(self.ends[first])
        if begin + len(ids) > len(self.ids):
            self.ids = np.pad(self.ids, (0, begin + 2 * len(ids)))
        self.ids[begin : begin + len(ids)] = ids
        self.ends[first + 1 : last + 1] = begin + np.cumsum(lengths)
        self.whole[first:last] = [not w.isascii() and WIDE_BLANK.search(w) is not None for w in words]
        self.keys[:, first:last] = keys
        self.known = last
        numbers = np.arange(first, last, dtype=np.int32)
        self.table[(keys[0] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = numbers
        return numbers

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word, which is learnt if it is new."""
        symbols = BYTE_VALUES[data]
        keys = np.stack([h.spans(symbols, starts, ends) for h in self.hashers])
        found = self.table[(keys[0] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        new = np.flatnonzero((found < 0) | (self.keys[0, found] != keys[0]) | (self.keys[1, found] != keys[1]))
        if len(new):
            order = new[np.lexsort(keys[:, new])]
            differs = np.append(True, (keys[:, order[1:]] != keys[:, order[:-1]]).any(0))
            each = order[differs]
            words = [data[a:b].tobytes().decode() for a, b in zip(starts[each].tolist(), ends[each].tolist())]
            found[order] = self.learn(words, keys[:, each])[np.cumsum(differs) - 1]
        return found

    def texts_to_keep_whole(self, data: np.ndarray, kind: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts have two white space characters in a row, or a special token."""
        places = np.flatnonzero((kind[1:] == BLANK) & (kind[:-1] == BLANK)) + 1
        places = places[~np.isin(places, offsets)]
        whole, flat = np.zeros(len(offsets) - 1, bool), data.tobytes()
        found = [m.start() for s in self.special for m in re.finditer(re.escape(s), flat)]
        whole[np.searchsorted(offsets, np.concatenate([places, found]).astype(np.int64), "right") - 1] = True
        return whole

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; NULL counts as empty."""
        for _, _, data, offsets in text_slices(texts):
            if self.known > KEPT_WORDS:
                self.forget()
            kind = KINDS[data]
            starts = word_starts(data, kind, offsets)
            starts, ends, firsts = starts[:-1], starts[1:], np.searchsorted(starts, offsets)
            numbers = self.numbers(data, starts, ends)
            length = self.ends[numbers + 1] - self.ends[numbers]
            before = np.concatenate([[0], np.cumsum(length)])
            ids = self.ids[np.arange(before[-1]) + np.repeat(self.ends[numbers] - before[:-1], length)]
            apart = self.texts_to_keep_whole(data, kind, offsets) | (np.diff(np.concatenate([[0], np.cumsum(self.whole[numbers])])[firsts]) > 0)
            bounds = before[firsts]
            for k in range(len(offsets) - 1):
                if apart[k]:
                    yield self.ids_of([data[offsets[k] : offsets[k + 1]].tobytes().decode()])[0]
                else:
                    yield ids[bounds[k] : bounds[k + 1]]


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Encode documents in ascending ``doc_id`` order into files below ``folder``.

    Needs ``doc_id`` and ``text``. Each text, NULL as empty, is followed by
    ``end_id``. Rows that share an id keep an order by text; a NULL id comes
    first. Returns the manifest: one row per file, in order of ``part``. A task
    that runs again writes a file of its own, and only the manifest's files count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        import zstandard

        cache = worker_cache("token encoders")
        if tokenizer_file not in cache:
            cache[tokenizer_file] = WordEncoder(tokenizer_file)
        encoder, packer = cache[tokenizer_file], zstandard.ZstdCompressor(level=1)
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:12]}.zst"
        out, ids, entries, tokens = None, [], [], 0
        for batch in batches:
            out = out or open_file(path, "write")
            ids += [(i if i is not None else 0, i is not None) for i in batch.column(0).to_pylist()]
            for coded in encoder.encode(batch.column(1)):
                raw = np.append(coded, np.uint32(end_id)).astype("<u4").tobytes()
                frame = packer.compress(raw)
                out.write(frame)
                entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
                tokens += len(raw) // 4
        if out is None:
            return
        named = np.array(ids, dtype=[("doc_id", "<i8"), ("known", "u1")]).tobytes()
        table = np.array(entries, ENTRY).tobytes() + np.array([(len(entries), WITH_CHECKSUMS, SEEKABLE_MAGIC)], FOOTER).tobytes()
        for magic, body in ((SKIPPABLE_IDS, named), (SKIPPABLE_TABLE, table)):
            out.write(np.array([(magic, len(body))], HEADER).tobytes() + body)
        out.close()
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "file": [path], "documents": [len(entries)], "tokens": [tokens]}
        )

    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(F.col("doc_id").cast("long"), "text")
    )
    return write_parquet(ordered.mapInArrow(write, MANIFEST), f"{folder}/manifest")


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, path: str):
        self.stream = open_file(path, "read")
        size = self.stream.size()
        footer = np.frombuffer(self.stream.read_at(FOOTER.itemsize, size - FOOTER.itemsize), FOOTER)[0]
        if footer["magic"] != SEEKABLE_MAGIC:
            raise ValueError(f"{path} does not end with a seek table")
        frames = int(footer["frames"])
        table_at = size - FOOTER.itemsize - frames * ENTRY.itemsize
        self.entries = np.frombuffer(self.stream.read_at(frames * ENTRY.itemsize, table_at), ENTRY)
        self.begins = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        named = self.stream.read_at(frames * 9, int(self.begins[-1]) + HEADER.itemsize)
        names = np.frombuffer(named, dtype=[("doc_id", "<i8"), ("known", "u1")])
        self.doc_ids = [int(i) if known else None for i, known in names]

    def read(self, first: int, count: int = 1) -> list[bytes]:
        """Checked token bytes of ``count`` documents from place ``first`` on."""
        import xxhash
        import zstandard

        begin, end = int(self.begins[first]), int(self.begins[first + count])
        packed, unpacker, out = self.stream.read_at(end - begin, begin), zstandard.ZstdDecompressor(), []
        for k in range(first, first + count):
            raw = unpacker.decompress(packed[self.begins[k] - begin : self.begins[k + 1] - begin])
            if len(raw) != self.entries["raw"][k] or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.entries["checksum"][k]:
                raise ValueError(f"frame {k} is damaged")
            out.append(raw)
        return out


def read_tokens(manifest: DataFrame, with_tokens: bool = True) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``tokens``.

    ``start`` counts the ids of all documents before this one over all files.
    Files are read by separate tasks, a few hundred frames at a time.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", tokens array<long>" * with_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, start = TokenFile(row["file"]), row["start"]
                for lo in range(0, len(file.doc_ids), 256):
                    raw = file.read(lo, min(256, len(file.doc_ids) - lo))
                    lengths = np.array([len(r) // 4 for r in raw], np.int64)
                    starts = start + np.concatenate([[0], np.cumsum(lengths)])
                    start = int(starts[-1])
                    columns = {
                        "doc_id": pa.array(file.doc_ids[lo : lo + 256], pa.int64()),
                        "start": starts[:-1],
                        "n_tokens": lengths,
                        "ids_crc32": pa.array([zlib.crc32(r) for r in raw], pa.int64()),
                    }
                    if with_tokens:
                        columns["tokens"] = pa.array([np.frombuffer(r, "<u4").astype(np.int64) for r in raw], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_pydict(columns)

    # One row per file, which the number of write tasks bounds.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return placed.repartition(max(1, manifest.count())).mapInArrow(read, schema)


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_token_files(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids to seekable files and report what they hold, read back."""
    folder = Workspace(spark, "token-files").root
    manifest = write_tokens(read_documents(spark, source_dir), tokenizer_file or default_tokenizer(), folder, end_id=0)
    return read_tokens(manifest, with_tokens=False)

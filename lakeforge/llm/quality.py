"""Document quality from a byte-level convolutional network written in numpy.

A document's UTF-8 bytes are cut into chunks that overlap by one filter width
less a byte, so every window of the whole text lies in one of them. Each byte
has a learned vector; learned filters slide over the chunk; the strongest
response of each filter stands for the chunk. The chunks' responses are combined
by their mean and their maximum, and a last layer turns them into the
probability that the document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.hashing import text_slices
from lakeforge.llm.labels import held_out, labelled_sample
from lakeforge.llm.tables import read_documents

#: Bytes a filter sees, numbers per byte, filters, and bytes per chunk.
WIDTH, DEPTH, FILTERS, CHUNK = 8, 4, 32, 256

#: Labelled documents that the network is fitted on, at most.
SAMPLE_ROWS = 6000

#: Probability from which a document counts as good.
THRESHOLD = 0.3


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks (rows of bytes, padded with 0) and each document's first chunk.

    An empty document has one chunk of padding.
    """
    step = CHUNK - WIDTH + 1
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-(lengths - WIDTH + 1) // step))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    begins = np.repeat(offsets[:-1], counts) + place * step
    ends = np.repeat(offsets[1:], counts)
    at = begins[:, None] + np.arange(CHUNK)
    padded = np.append(data, np.uint8(0))
    return padded[np.where(at < ends[:, None], at, len(data))], firsts


@dataclass
class ByteNetwork:
    """Weights of the network, its forward pass and its training."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def begin(self, seed: int) -> None:
        draw = np.random.default_rng(seed)
        self.weights = {
            "bytes": draw.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            "filters": draw.normal(0, (WIDTH * DEPTH) ** -0.5, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
            "shift": np.zeros(FILTERS, np.float32),
            "out": np.zeros(2 * FILTERS, np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def responses(self, chunks: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of each filter in each chunk, and where it was if asked for.

        The windows that start at the same place modulo the filter width lie end
        to end in memory, so each such phase is one matrix product without copies.
        """
        count = len(chunks)
        flat = np.append(self.weights["bytes"][chunks].ravel(), np.zeros(WIDTH * DEPTH, np.float32))
        best, where = np.full((count, FILTERS), -np.inf, np.float32), np.zeros((count, FILTERS), np.int64) if places else None
        for phase in range(WIDTH):
            windows = flat[phase * DEPTH :][: count * CHUNK * DEPTH].reshape(-1, WIDTH * DEPTH)
            found = (windows @ self.weights["filters"]).reshape(count, CHUNK // WIDTH, FILTERS)
            found = found[:, : -1 if phase else None]  # the last one reaches into the next chunk
            if places:
                top = found.argmax(1)
                value = np.take_along_axis(found, top[:, None], 1)[:, 0]
                where = np.where(value > best, top * WIDTH + phase, where)
                best = np.maximum(best, value)
            else:
                np.maximum(best, found.max(1), out=best)
        return best, where

    def combine(self, best: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document features (mean and maximum over chunks) and the logit."""
        active = np.tanh(best + self.weights["shift"])
        counts = np.diff(firsts)[:, None].astype(np.float32)
        features = np.hstack([np.add.reduceat(active, firsts[:-1]) / counts, np.maximum.reduceat(active, firsts[:-1])])
        return features, features @ self.weights["out"] + self.weights["bias"]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probabilities for the documents that lie end to end in ``data``."""
        chunks, firsts = cut_chunks(data, offsets)
        best = np.vstack([self.responses(chunks[lo : lo + 512])[0] for lo in range(0, len(chunks), 512)])
        return 1 / (1 + np.exp(-self.combine(best, firsts)[1].astype(np.float64)))

    def gradients(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss; only the winning windows take part."""
        w = self.weights
        chunks, firsts = cut_chunks(data, offsets)
        best, where = self.responses(chunks, places=True)
        features, logits = self.combine(best, firsts)
        error = ((1 / (1 + np.exp(-logits)) - labels) / len(labels)).astype(np.float32)
        counts = np.diff(firsts)
        doc = np.repeat(np.arange(len(labels)), counts)
        active = np.tanh(best + w["shift"])
        is_top = (active == features[doc, FILTERS:]).astype(np.float32)
        is_top /= np.add.reduceat(is_top, firsts[:-1])[doc]  # equal chunks share the slope
        back = error[doc, None] * (w["out"][:FILTERS] / counts[doc, None] + w["out"][FILTERS:] * is_top)
        back = (back * (1 - active**2)).astype(np.float32)
        seen = chunks[np.arange(len(chunks))[:, None, None], where[:, :, None] + np.arange(WIDTH)]
        inputs = w["bytes"][seen].reshape(len(chunks), FILTERS, WIDTH * DEPTH)
        to_bytes = (back[:, :, None] * w["filters"].T).reshape(-1, DEPTH)
        byte_grad = np.stack([np.bincount(seen.ravel(), to_bytes[:, k], 256) for k in range(DEPTH)], 1)
        return {
            "bytes": byte_grad,
            "filters": np.einsum("cf,cfk->kf", back, inputs),
            "shift": back.sum(0),
            "out": features.T @ error,
            "bias": error.sum(keepdims=True),
        }


def fit_network(texts: list[str], labels: np.ndarray, steps: int = 1200, batch: int = 32, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Train on whole texts with Adam, for about ``steps`` updates.

    Without texts, every document scores one half.
    """
    network = ByteNetwork()
    network.begin(seed)
    encoded, draw = [t.encode() for t in texts], np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second, step = {k: np.zeros_like(v) for k, v in network.weights.items()}, 0
    while encoded and step < steps:
        order = draw.permutation(len(encoded))
        for lo in range(0, len(order), batch):
            rows = [encoded[i] for i in order[lo : lo + batch]]
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
            grads = network.gradients(np.frombuffer(b"".join(rows), np.uint8), offsets, labels[order[lo : lo + batch]])
            step += 1
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                network.weights[k] -= (rate * max(0.02, 1 - step / steps) * change).astype(np.float32)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score`` of every document, from its whole text only.

    A NULL text scores as an empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(data, offsets) for _, _, data, offsets in text_slices(batch.column(1))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": np.concatenate([np.zeros(0), *scores])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, network: ByteNetwork, least: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(data, offsets) for _, _, data, offsets in text_slices(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) >= least))

    return docs.mapInArrow(keep, docs.schema)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Fit a network on at most ``sample_rows`` labelled documents outside the held-out part."""
    known = labelled_sample(docs, labels, "quality", sample_rows)
    return fit_network(known.text.tolist(), known.label.to_numpy(np.float32))


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Fit on labelled documents outside the held-out part and score all.

    Returns ``doc_id, held_out, score, predicted``, a row per input row.
    """
    return score_quality(docs, fit_quality(docs, labels, sample_rows)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from the ``labels`` table."""
    return quality_scores(read_documents(spark, source_dir), read_documents(spark, source_dir, "labels"))

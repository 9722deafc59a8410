"""Toxicity by non-negative positive-unlabelled learning.

Only toxic examples are confirmed; all other text is unlabelled and holds some
toxic documents too. The classifier therefore minimises an estimate of the
ordinary risk that needs no confirmed clean text: with the share of toxic
documents (the class prior) p,

    p * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - p * loss(toxic as clean))

where the maximum keeps the clean part's estimate from turning negative, which
would mean that the model has memorised the unlabelled sample.

The model is linear over the distinct words of a text and their beginnings, which
catch inflected and compound forms. Letters are lower-cased and punctuation
separates words, so capitals and decorated words count alike. A penalty on the
weights leaves features without evidence at 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.hashing import ALPHANUMERIC, BYTE_VALUES, U64, SpanHasher, lower_letters, text_slices, word_spans
from lakeforge.llm.labels import held_out, labelled_sample
from lakeforge.llm.tables import read_documents

#: Bytes of the word beginnings that count as features, beside whole words.
BEGINNINGS = (4, 5, 6, 7)

#: A feature counts if it is so many times as frequent in toxic texts as in unlabelled ones.
LIFT = 3

#: Confirmed toxic texts and unlabelled texts that the model is fitted on, at most.
TOXIC_ROWS, UNLABELLED_ROWS = 4000, 12000

#: Probability from which a document counts as toxic.
THRESHOLD = 0.5


class FeatureReader:
    """Distinct word features of texts, as pairs of a text's number and a feature's hash."""

    def __init__(self, known: np.ndarray | None = None):
        """``known``: sorted hashes of the only features to report."""
        self.hasher, self.known, self.likely = SpanHasher(), known, None
        if known is not None:
            self.likely = np.zeros(1 << 16, bool)
            self.likely[known & U64(0xFFFF)] = True

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC)
        texts, values = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts)), BYTE_VALUES[lower_letters(data)]
        found = []
        for size in (0, *BEGINNINGS):
            longer = np.flatnonzero(ends - starts > size) if size else slice(None)
            begin = starts[longer]
            hashes = self.hasher.spans(values, begin, begin + size if size else ends) ^ U64(size)
            text = texts[longer]
            if self.known is not None:
                hit = np.flatnonzero(self.likely[hashes & U64(0xFFFF)])
                hit = hit[np.isin(hashes[hit], self.known)]
                hashes, text = hashes[hit], text[hit]
            found.append(np.unique(np.rec.fromarrays([text, hashes], names="text,feature")))
        every = np.concatenate(found)
        return every["text"], every["feature"]


@dataclass
class WordWeights:
    """A fitted model: hashes of the features whose weight is not 0 (sorted), and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, reader: FeatureReader, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probabilities of the texts that lie end to end in ``data``."""
        text, feature = reader.read(data, offsets)
        found = self.weights[np.searchsorted(self.features, feature)] if len(feature) else np.zeros(0)
        return 1 / (1 + np.exp(-np.bincount(text, found, len(offsets) - 1) - self.bias))


def text_counts(texts: list[str], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features (sorted hashes) and the number of texts that have each; ``known`` limits them."""
    reader, features, totals = FeatureReader(known), np.zeros(0, U64), np.zeros(0, np.int64)
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        found, times = np.unique(reader.read(data, offsets)[1], return_counts=True)
        every, place = np.unique(np.concatenate([features, found]), return_inverse=True)
        totals = np.bincount(place, np.concatenate([totals, times]), len(every)).astype(np.int64)
        features = every
    return features, totals


def telling_features(toxic: list[str], unlabelled: list[str]) -> np.ndarray:
    """Features of two toxic texts or more that are much rarer in unlabelled texts."""
    features, times = text_counts(toxic)
    features, times = features[times >= 2], times[times >= 2]
    common, elsewhere = text_counts(unlabelled, features)
    other = np.zeros(len(features), np.int64)
    other[np.searchsorted(features, common)] = elsewhere
    return features[times / len(toxic) >= LIFT * other / len(unlabelled)]


class Sample:
    """The known features of some texts, laid out for repeated passes."""

    def __init__(self, texts: list[str], known: np.ndarray):
        reader, found = FeatureReader(known), []
        for first, _, data, offsets in text_slices(pa.array(texts, pa.string())):
            text, feature = reader.read(data, offsets)
            found.append((text + first, np.searchsorted(known, feature)))
        self.count, self.features = len(texts), len(known)
        self.texts, self.places = (np.concatenate(c) for c in zip(*found))

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.texts, weights[self.places], self.count) + bias

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Sum of a value per text over the texts that have each feature."""
        return np.bincount(self.places, per_text[self.texts], self.features)


def fit_toxicity(toxic: list[str], unlabelled: list[str], prior: float, steps: int = 300, evidence: float = 1.0, rate: float = 0.1) -> WordWeights:
    """Minimise the non-negative risk with Adam and an L1 penalty.

    ``evidence`` is the penalty in units of one toxic document: a feature gets a
    weight only if its excess among toxic texts is larger. Features of a single
    toxic text, and those hardly more frequent in toxic texts, are left out. Without toxic or without unlabelled texts the model
    knows the prior only.
    """
    base = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return WordWeights(np.zeros(0, U64), np.zeros(0), base)
    features = telling_features(toxic, unlabelled)
    known, rest = Sample(toxic, features), Sample(unlabelled, features)
    penalty = evidence * prior / known.count
    weights, bias = np.zeros(len(features)), base
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        on_known, on_rest = known.logits(weights, bias), rest.logits(weights, bias)
        # Logistic loss: its slope is the predicted probability less the target.
        p_known, p_rest = 1 / (1 + np.exp(-on_known)), 1 / (1 + np.exp(-on_rest))
        clean_risk = np.logaddexp(0, on_rest).mean() - prior * np.logaddexp(0, on_known).mean()
        from_known, from_rest = prior * (p_known - 1) / known.count, np.zeros(rest.count)
        if clean_risk >= 0:
            from_known = from_known - prior * p_known / known.count
            from_rest = p_rest / rest.count
        slope = known.spread(from_known) + rest.spread(from_rest)
        still = weights == 0
        slope = np.where(still, np.sign(slope) * np.maximum(0, np.abs(slope) - penalty), slope + penalty * np.sign(weights))
        slope = np.append(slope, from_known.sum() + from_rest.sum())
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        change = rate * (1 - step / (steps + 1)) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-12)
        moved = weights - np.where(still & (slope[:-1] == 0), 0, change[:-1])
        weights = np.where(moved * weights < 0, 0, moved)  # a weight stops at 0 before it changes sign
        bias -= change[-1]
    used = np.flatnonzero(weights)
    return WordWeights(features[used], weights[used], float(bias))


def score_toxicity(docs: DataFrame, model: WordWeights) -> DataFrame:
    """``doc_id`` and ``score`` of every document, from its whole text only.

    A NULL text scores as an empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(model.features)
        for batch in batches:
            scores = [model.score(reader, data, offsets) for _, _, data, offsets in text_slices(batch.column(1))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": np.concatenate([np.zeros(0), *scores])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> DataFrame:
    """Fit on confirmed toxic and unlabelled documents outside the held-out part and score all.

    The class prior is the toxic share of the labels outside the held-out part.
    Returns ``doc_id, held_out, score, predicted``, a row per input row.
    """
    usable = labels.dropna(subset=["doc_id", "toxic"]).filter(~held_out(F.col("doc_id")))
    share = usable.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    prior = min(0.5, max(0.001, share or 0.0))
    toxic = labelled_sample(docs, labels.filter("toxic = 1"), "toxic", toxic_rows).text.tolist()
    others = docs.select("doc_id", "text").dropna().filter(~held_out(F.col("doc_id")))
    ids = others.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled_rows)
    unlabelled = others.join(F.broadcast(ids.distinct()), "doc_id").toPandas().sort_values(["doc_id", "text"]).text.tolist()
    return score_toxicity(docs, fit_toxicity(toxic, unlabelled, prior)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def run_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the ``labels`` table's toxic documents."""
    return toxicity_scores(read_documents(spark, source_dir), read_documents(spark, source_dir, "labels"))

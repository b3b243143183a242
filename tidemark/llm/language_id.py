"""Language of whole texts by the nearest of several centroids per language.

A text becomes a vector of its letter trigrams, hashed to a fixed number of
dimensions, weighted by log frequency and inverse document frequency and
normalised. The labelled sample of each language is clustered into several
centroids (spherical k-means), so a language may have distinct registers. A
text gets the language of the centroid with the greatest cosine. It is rejected
if it is further from that centroid than texts of the language are from each other:
below ``REJECT_SHARE`` of the least cosine between a text of the language's sample
and the sum of the others. A language with a single text rejects nothing.

Fitting reads at most ``SAMPLE_PER_LANGUAGE`` rows of each language, chosen by a
hash of their text; prediction reads every text in full.

Null texts and texts without a letter give ``und`` with score 0 and are
rejected. Texts of a few letters get a best guess. With no labelled rows every
text is ``und``. Repeated rows get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

DIMENSIONS = 4096
SAMPLE_PER_LANGUAGE = 600
CENTROIDS_PER_LANGUAGE = 4
REJECT_SHARE = 0.5
UNDETERMINED = "und"

#: Texts turned into vectors at a time, which bounds memory.
_ROWS = 256

# Letters of any case share a class; other ASCII characters separate words. The
# bytes of all other characters keep their own values.
_CLASS = np.zeros(256, np.uint32)
for _byte in range(26):
    _CLASS[[65 + _byte, 97 + _byte]] = _byte + 1
_CLASS[128:] = np.arange(128) + 27


def text_vectors(texts: pa.Array) -> np.ndarray:
    """Log trigram counts, one row per text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    counts = np.zeros((len(texts), DIMENSIONS), np.float32)
    if offsets[-1] == offsets[0]:
        return counts
    classes = _CLASS[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    bounds = offsets - offsets[0]
    for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        own = np.concatenate([[0], classes[start:end], [0]]).astype(np.uint32)
        grams = (own[:-2] * np.uint32(24_036_583) + own[1:-1] * np.uint32(155_921) + own[2:] * np.uint32(6_700_417)) >> np.uint32(7)
        # A gram with a separator in its middle spans two words and says little.
        counts[row] = np.bincount(grams[own[1:-1] > 0] % DIMENSIONS, minlength=DIMENSIONS)
    return np.log1p(counts, out=counts)


@dataclass
class LanguageModel:
    """Centroids (a row each), their languages, rejection cosines and term weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Centroid number, cosine and whether it is rejected, per text."""
        vectors = _normalised(text_vectors(texts) * self.weights)
        if not len(self.centroids):
            return np.zeros(len(texts), int), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = vectors @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
        return best, score, score < self.least[best]


def _normalised(rows: np.ndarray) -> np.ndarray:
    length = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.maximum(length, 1e-12)[:, None]


def _least_cosine(vectors: np.ndarray) -> float:
    """The least cosine between one of the vectors and the sum of the others."""
    if len(vectors) < 2:
        return 0.0
    others = _normalised(vectors.sum(axis=0) - vectors)
    return float(np.einsum("ij,ij->i", vectors, others).min())


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids, each with at least one member."""
    chosen = [0]
    near = vectors @ vectors[0]
    for _ in range(min(k, len(vectors)) - 1):  # each start is the text furthest from the others
        chosen.append(int(near.argmin()))
        near = np.maximum(near, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(20):
        home = (vectors @ centroids.T).argmax(axis=1)
        centroids = _normalised(np.stack([vectors[home == c].sum(axis=0) if (home == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids[np.unique((vectors @ centroids.T).argmax(axis=1))]


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text, lang`` rows; rows without a language or text are left out."""
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("lang IS NOT NULL AND text IS NOT NULL")
    # Different texts count, so that copies neither crowd out others nor leave a language without any.
    sizes = {r["lang"]: max(1, r["texts"]) for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0), np.ones(DIMENSIONS, np.float32))
    # A tenth more than asked for, so that a hash that falls unevenly still gives enough.
    share = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, min(1.0, 1.1 * SAMPLE_PER_LANGUAGE / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    picked = rows.where(place < share[F.col("lang")] * 1_000_000).dropDuplicates()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                some = batch.slice(at, _ROWS)
                found = text_vectors(some.column(0)).astype(np.float16)
                yield pa.RecordBatch.from_arrays([some.column(1), pa.array([v.tobytes() for v in found], pa.binary())], ["lang", "vector"])

    sample: dict[str, list[bytes]] = {}
    for row in picked.mapInArrow(vectors, "lang string, vector binary").toLocalIterator():
        sample.setdefault(row["lang"], []).append(row["vector"])
    stacked = {lang: np.frombuffer(b"".join(sorted(own)[:SAMPLE_PER_LANGUAGE]), np.float16).reshape(-1, DIMENSIONS) for lang, own in sorted(sample.items())}
    seen = sum((v > 0).sum(axis=0) for v in stacked.values())
    weights = np.log((1 + sum(map(len, stacked.values()))) / (1 + seen)).astype(np.float32) + np.float32(1)
    languages, centroids, least = [], [], []
    for lang, own in stacked.items():
        unit = _normalised(own.astype(np.float32) * weights)
        unit = unit[unit.any(axis=1)]
        if len(unit):
            found = _clusters(unit, CENTROIDS_PER_LANGUAGE)
            languages += [lang] * len(found)
            centroids.append(found)
            # A centroid may have a single text, which tells nothing of how far others are.
            least += [_least_cosine(unit)] * len(found)
    if not centroids:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0), weights)
    return LanguageModel(languages, np.concatenate(centroids), REJECT_SHARE * np.array(least), weights)


def predict(docs: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """Add ``lang_pred, score, rejected`` to the rows, from their text alone."""
    schema = docs.sparkSession.createDataFrame([], docs.schema).select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                some = batch.slice(at, _ROWS)
                texts = some.column(some.schema.get_field_index(column))
                best, score, rejected = model.predict(texts)
                # Any letter, in any script; the vectors only know bytes.
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                known = lettered & bool(model.languages)
                columns = [pa.array(names[np.where(known, best, len(names) - 1)], pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(rejected | ~known)]
                yield pa.RecordBatch.from_arrays([*some.columns, *columns], [*some.schema.names, "lang_pred", "score", "rejected"])

    return docs.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document: doc_id, held_out, lang_pred, score, rejected.

    Learns from labelled documents outside the held-out quarter.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()))
    found = predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")

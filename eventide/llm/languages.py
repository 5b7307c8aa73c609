"""Language of whole texts by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed byte pairs and triples of unit length; its language
is that of the centroid with the largest cosine. A text further from it than nearly all labelled texts
of that language, cut to a like length, is in no learned language and rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import slices
from eventide.llm.text import buffer

DIMENSIONS = 4096
# Labelled rows that the centroids are fitted on, shared evenly by the languages.
SAMPLE_ROWS = 3000
CENTROIDS = 4
# Characters that labelled texts are cut to: short texts lie further from their centroids than long ones.
LENGTHS = (16, 32, 64, 128, 512)
# Share of a language's long labelled texts that count as outliers, and the part of the others' least cosine that a text must reach.
OUTLIERS, MARGIN = 0.01, 0.9

_LETTER = regex.compile(r"\p{L}")
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[:128] = 32
_PLAIN[ord("a"):ord("z") + 1] = _PLAIN[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte pairs and triples, a row per text; marks and digits count as spaces."""
    data, offsets = buffer(texts)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        x = _PLAIN[data[a:b]]
        pairs = x[:-1] | x[1:] << np.uint32(8)
        grams = np.concatenate((pairs[pairs != 0x2020], pairs[:-1] | x[2:] << np.uint32(16))) if b - a > 2 else pairs
        out[row] = np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=DIMENSIONS)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _clustered(x: np.ndarray, k: int) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from vectors far from each other."""
    centers = _unit(x.mean(0, keepdims=True))
    while len(centers) < min(k, len(x)):
        centers = np.vstack((centers, x[np.argmin((x @ centers.T).max(1))]))
    for _ in range(10):
        nearest = (x @ centers.T).argmax(1)
        centers = _unit(np.stack([x[nearest == c].mean(0) if (nearest == c).any() else centers[c] for c in range(len(centers))]))
    return centers


def _least_cosines(texts: pa.Array, idf: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Cosine that a text of the language reaches at each of ``LENGTHS``: that of the long ones, less what cutting them costs."""
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    long = texts.filter(pa.array(sizes >= min(LENGTHS[-1], sizes.max())))

    def cosines(texts):
        return (_unit(np.log1p(term_counts(texts)) * idf) @ centers.T).max(1)

    whole = cosines(long)
    cut = np.array([np.median(cosines(pc.utf8_slice_codeunits(long, 0, n))) for n in LENGTHS])
    return (MARGIN * np.quantile(whole, OUTLIERS) * cut / max(np.median(whole), 1e-12)).astype(np.float32)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Centroids and least cosines of each language from a bounded sample of labelled rows (``SAMPLE_ROWS``).

    Rows without text or language teach nothing. Without any labelled row there are no centroids.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(SAMPLE_ROWS).collect()}
    quota = max(1, SAMPLE_ROWS // max(1, len(counts)))
    sample = rows.sampleBy("lang", {k: min(1.0, 1.2 * quota / n) for k, n in counts.items()}, seed=1).limit(2 * SAMPLE_ROWS).toArrow()
    if not sample.num_rows:
        return {"names": [], "idf": np.ones(DIMENSIONS, np.float32), "centers": np.zeros((0, DIMENSIONS), np.float32),
                "least": np.zeros((0, len(LENGTHS)), np.float32)}
    seen = np.concatenate([term_counts(b.column("text")) for b in slices(iter(sample.to_batches()), "text")])
    labels = np.array(sample.column("lang").to_pylist())
    idf = np.log((1 + len(seen)) / (1 + (seen > 0).sum(0))).astype(np.float32) + 1
    vectors = _unit(np.log1p(seen) * idf)
    texts = sample.column("text").combine_chunks()
    names, centers, least = [], [], []
    for name in sorted(set(labels.tolist())):
        found = _clustered(vectors[labels == name], CENTROIDS)
        names += [name] * len(found)
        centers.append(found)
        least += [_least_cosines(texts.filter(pa.array(labels == name)), idf, found)] * len(found)
    return {"names": names, "idf": idf, "centers": np.concatenate(centers).astype(np.float32), "least": np.stack(least)}


def identify(docs: DataFrame, model: dict, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for every whole text.

    A null text or one without a letter is ``und`` with score 0, and rejected. Only ``key`` and
    ``text`` are read; repeated rows each give a row.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches):
        names = np.array([*model["names"], "und"], object)
        least = np.vstack((model["least"], np.full((1, len(LENGTHS)), 2, np.float32)))
        for part in slices(batches, "text", 2 << 20):
            vectors = _unit(np.log1p(term_counts(part.column("text"))) * model["idf"])
            near = np.hstack((vectors @ model["centers"].T, np.full((len(vectors), 1), -1, np.float32)))
            best = near.argmax(1)
            best[[not _LETTER.search(t or "") for t in part.column("text").to_pylist()]] = len(names) - 1
            score = np.clip(near[np.arange(len(near)), best], 0, 1).astype(np.float64)
            sizes = pc.fill_null(pc.utf8_length(part.column("text")), 0).to_numpy(zero_copy_only=False)
            length = np.maximum(np.searchsorted(LENGTHS, sizes, "right") - 1, 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(names[best], pa.string()), pa.array(score), pa.array(score < least[best, length])],
                ["key", "lang_pred", "score", "rejected"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("key", key)

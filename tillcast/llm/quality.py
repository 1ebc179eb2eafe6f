"""Text quality scoring with a support vector machine on naive Bayes features (NBSVM).

Features are binary n-gram indicators scaled by their log-count ratio between high-quality and low-quality texts (Wang
and Manning, "Baselines and Bigrams", 2012). A linear model with hinge loss is fitted to these vectors by dual
coordinate descent (Hsieh et al., 2008). Both word and word-shape n-grams are used; the shapes let the model recognize
all-caps text, markup and repeated words even in unseen vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tillcast.llm.batches import map_slices, to_utf8_bytes
from tillcast.llm.model_files import load_model, save_model

# Word shapes map uppercase letters to A, digits to 0, and lowercase letters and all non-ASCII bytes to a.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 0x80),
)

# Multiplicative hashing constant: an odd number near 2^64 divided by the golden ratio, which mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Scales the decision value before the sigmoid so that the SVM margins map to scores of 0.05 and 0.95.
_SIGMOID_SCALE = 3.0


@dataclass(frozen=True)
class QualitySettings:
    """Feature extraction and training hyperparameters.

    N-grams of up to ``word_order`` words and ``shape_order`` shapes are hashed to ``hash_bits`` bits. Training uses at
    most ``sample_rows`` labelled documents. ``smoothing`` is added to the class counts and ``cost`` weights the hinge
    loss. The solver stops when no projected gradient exceeds ``tolerance``, or after ``max_passes``.
    """

    word_order: int = 2
    shape_order: int = 3
    hash_bits: int = 20
    sample_rows: int = 10_000
    smoothing: float = 1.0
    cost: float = 1.0
    tolerance: float = 0.05
    max_passes: int = 100
    seed: int = 42


@dataclass(frozen=True)
class QualityClassifier:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    settings: QualitySettings

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityClassifier:
        """Train on the ``documents`` that ``labels`` marks as high quality (1) or low quality (0).

        Other labels and null ids are ignored, and conflicting labels resolve to 0. Duplicate ids count once. With no
        labelled documents, every score will be 0.5. The model does not depend on how the inputs are partitioned.
        """
        raw_labels = labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        texts = documents.select(
            col(id_column).alias("id"), to_utf8_bytes(text_column).alias("data")
        )
        valid_labels = (
            raw_labels.filter("label IN (0, 1)")
            .groupBy("id")
            .agg(F.min("label").alias("label"))
        )
        candidates = valid_labels.join(texts.select("id"), "id", "left_semi").orderBy(
            xxhash64(lit(settings.seed), "id"), "id"
        )
        # Sampling on ids alone gives a bounded table that can be broadcast, which avoids shuffling the text.
        labelled = texts.join(broadcast(candidates.limit(settings.sample_rows)), "id")
        ngrams = map_slices(
            col("data"), partial(_indicator_lists, settings=settings), "array<int>"
        )
        examples = (
            labelled.withColumn("ngrams", ngrams)
            .groupBy("id", "label")
            .agg(F.min("ngrams").alias("ngrams"))
        )
        sample = examples.toArrow()
        # Reorder zero-copy views of the n-grams, since sorting the table would copy them twice.
        order = pc.sort_indices(sample["id"]).to_numpy()
        rows = [ngrams.values.to_numpy() for ngrams in sample["ngrams"]]
        return cls.from_ngrams(
            [rows[index] for index in order],
            sample["label"].to_numpy()[order] == 1,
            settings,
        )

    @classmethod
    def from_ngrams(
        cls, rows: Sequence[np.ndarray], labels: np.ndarray, settings: QualitySettings
    ) -> QualityClassifier:
        """Train on each text's :func:`ngram_indicators` and boolean ``labels`` (true for high quality)."""
        ratios = log_count_ratios(
            rows, labels, 1 << settings.hash_bits, settings.smoothing
        )
        vectors = [(row, _l2_normalize(ratios[row])) for row in rows]
        return cls(
            ratios,
            *fit_linear_svm(
                vectors, np.where(labels, 1.0, -1.0), len(ratios), settings
            ),
            settings,
        )

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``score`` column: the quality of the whole text, from 0 (low) to 1 (high).

        Null and empty texts are scored by the bias alone, and identical texts get identical scores. Duplicate rows and
        other columns are preserved, and empty input gives empty output.
        """
        return documents.withColumn(
            "score", map_slices(to_utf8_bytes(text_column), self._scores, "double")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_model(
            spark,
            path,
            {"bias": self.bias, "settings": asdict(self.settings)},
            [self.ratios, self.weights],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        metadata, (ratios, weights) = load_model(spark, path)
        return cls(
            ratios, weights, metadata["bias"], QualitySettings(**metadata["settings"])
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        rows = (ngram_indicators(text, self.settings) for text in texts.to_pylist())
        decisions = np.fromiter(
            (
                self.weights.take(row) @ _l2_normalize(self.ratios.take(row))
                for row in rows
            ),
            np.float64,
        )
        return pa.array((1 + np.tanh(_SIGMOID_SCALE * (decisions + self.bias) / 2)) / 2)


def ngram_indicators(text: bytes, settings: QualitySettings) -> np.ndarray:
    """Return the distinct hashes of a text's word and shape n-grams. Consecutive repeats get a special shape."""
    words = _word_hashes(text)
    char_classes = np.frombuffer(b" " + text.translate(_WORD_SHAPE_TABLE), np.uint8)
    shapes = ~_word_hashes(
        char_classes[1:].compress(char_classes[1:] != char_classes[:-1]).tobytes()
    )
    shapes[1:][words[1:] == words[:-1]] = _HASH_MULTIPLIER
    hashes = []
    for tokens, order in ((words, settings.word_order), (shapes, settings.shape_order)):
        ngrams = tokens * _HASH_MULTIPLIER
        for size in range(1, order + 1):
            hashes.append(ngrams)
            ngrams = (ngrams[:-1] + tokens[size:]) * _HASH_MULTIPLIER
    buckets = np.sort(
        (np.concatenate(hashes) >> np.uint64(64 - settings.hash_bits)).astype(np.int32)
    )
    return np.concatenate(
        [buckets[:1], buckets[1:].compress(buckets[1:] != buckets[:-1])]
    )


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, features: int, smoothing: float
) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in the positive class to that in the negative class.

    ``smoothing`` applies to the class with the smaller total count and is scaled up proportionally for the other. This
    keeps unseen features neutral regardless of class imbalance.
    """
    counts = np.zeros((2, features), np.float32)
    for row, label in zip(rows, labels, strict=True):
        counts[int(label), row] += 1
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    negative_log_freq, positive_log_freq = np.log(
        counts / totals + smoothing / totals.min()
    )
    return positive_log_freq - negative_log_freq


def fit_linear_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    features: int,
    settings: QualitySettings,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM to sparse ``(indices, values)`` vectors by dual coordinate descent; return weights and bias.

    The bias is the weight of a constant feature. Examples whose dual variable stays at a bound are dropped from the
    active set (shrinking) and rechecked before convergence is declared.
    """
    weights = np.zeros(features, np.float32)
    bias = 0.0
    duals = np.zeros(len(vectors))
    rng = np.random.default_rng(settings.seed)
    active = all_examples = list(range(len(vectors)))
    for _ in range(settings.max_passes):
        max_gradient, next_active = 0.0, []
        for example in rng.permutation(active).tolist():
            (indices, values), sign, dual = (
                vectors[example],
                signs[example],
                duals[example],
            )
            gradient = sign * (float(weights.take(indices) @ values) + bias) - 1
            if (dual == 0 and gradient >= 0) or (
                dual == settings.cost and gradient <= 0
            ):
                continue
            duals[example] = min(
                max(dual - gradient / (float(values @ values) + 1), 0), settings.cost
            )
            step = float((duals[example] - dual) * sign)
            weights[indices] += step * values
            bias += step
            max_gradient = max(max_gradient, abs(gradient))
            next_active.append(example)
        if max_gradient <= settings.tolerance and active is all_examples:
            break
        active = next_active if max_gradient > settings.tolerance else all_examples
    return weights, bias


def _indicator_lists(texts: pa.Array, settings: QualitySettings) -> pa.Array:
    return pa.array(
        [ngram_indicators(text, settings) for text in texts.to_pylist()],
        pa.list_(pa.int32()),
    )


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    """Scale to unit L2 norm so that long and short texts carry equal weight."""
    return values / (np.sqrt(values @ values) or 1)

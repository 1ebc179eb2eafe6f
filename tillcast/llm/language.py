"""Language identification with a byte-level convolutional network.

Each text is split into overlapping fixed-length windows. The window probabilities are averaged, weighted by letter
count, so the score of a mixed-language text approximates the fraction written in its dominant language.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tillcast.llm.batches import (
    flatten_bytes,
    map_slices,
    sizes_to_offsets,
    iter_slices,
    strided_positions,
    to_utf8_bytes,
    with_struct_fields,
)
from tillcast.llm.byte_network import ByteNetwork
from tillcast.llm.model_files import load_model, save_model

UNDETERMINED = "und"

_PADDING = ord(" ")
_WINDOW_BATCH_SIZE = 128

# Normalizes the network's input bytes: lowercases A-Z and maps control characters to spaces.
_CASE_FOLD_TABLE = np.maximum(
    np.frombuffer(bytes(range(256)).lower(), np.uint8), _PADDING
)
_LETTER_BYTE_MASK = np.array(
    [byte >= 0x80 or chr(byte).isalpha() for byte in range(256)]
)

_LETTER_FOLD_TABLE = np.where(_LETTER_BYTE_MASK, _CASE_FOLD_TABLE, _PADDING)
_TRIGRAM_SLICE_BYTES = 1 << 18
_TRIGRAM_VOCAB_SIZE = 1 << 24
# The fraction of a language's windows treated as outliers, and the safety factor for the trigram coverage threshold.
_ODD_WINDOWS, _FAMILIAR_MARGIN = 0.01, 0.8


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture and training hyperparameters.

    Training uses at most ``sample_documents`` documents, split evenly across languages, with ``windows_per_document``
    evenly spaced windows from each. A ``short_share`` fraction of the windows is truncated to simulate short texts.
    """

    window_bytes: int = 96
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    sample_documents: int = 8_000
    windows_per_document: int = 6
    short_share: float = 0.5
    steps: int = 500
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: ByteNetwork
    settings: LanguageSettings

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        settings: LanguageSettings = LanguageSettings(),
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageIdentifier:
        """Train on labeled rows that contain a letter. If there are none, every prediction is undetermined.

        The id is only used for deterministic sampling, so the model does not depend on how the input is partitioned.
        """
        sample = _sample_windows(
            documents, settings, id_column, text_column, language_column
        )
        language_counts = pc.value_counts(sample["language"].combine_chunks())
        rng = np.random.default_rng(settings.seed)
        architecture = (
            settings.widths,
            settings.filters_per_width,
            settings.embedding_size,
        )
        network = ByteNetwork.random(len(language_counts), *architecture, rng)
        if len(language_counts) > 1:
            data, offsets = flatten_bytes(sample["window"].combine_chunks())
            windows = _windows(
                _sliding_windows(data, settings.window_bytes), offsets[:-1], offsets[1:]
            )
            language_offsets = sizes_to_offsets(
                language_counts.field("counts").to_numpy()
            )
            batches = [
                _sample_training_batch(windows, language_offsets, settings, rng)
                for _ in range(settings.steps)
            ]
            network.train(batches, settings.learning_rate)
        return cls(
            tuple(language_counts.field("values").to_pylist()), network, settings
        )

    def identify(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, the most likely language of each full text, and its probability as ``score``.

        Texts that are null or have no letters get ``und`` with score 0. Ties are broken by language name. Rows are
        scored independently, so duplicates are preserved and empty input returns no rows. Existing ``lang_pred`` and
        ``score`` columns are replaced; all other columns are preserved.
        """
        text_bytes = when(has_letter(text_column), to_utf8_bytes(text_column))
        return with_struct_fields(
            documents,
            map_slices(text_bytes, self._predict, "lang_pred string, score double"),
        )

    def recognizes(
        self,
        detector: UnknownLanguageDetector,
        min_score: float,
        text_column: str = "text",
    ) -> Column:
        """Return whether each text scores at least ``min_score`` and is in a known language.

        Running both checks in one UDF avoids an extra Python worker.
        """

        def is_recognized(texts: pa.Array) -> pa.Array:
            scores = self._predict(texts).field("score").to_numpy()
            return pa.array((scores >= min_score) & ~detector.are_foreign(texts))

        return map_slices(
            when(has_letter(text_column), to_utf8_bytes(text_column)),
            is_recognized,
            "boolean",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_model(
            spark,
            path,
            {"languages": self.languages, **asdict(self.settings)},
            self.network.parameters,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        metadata, (embedding, *filters, filter_bias, output, output_bias) = load_model(
            spark, path
        )
        languages = tuple(metadata.pop("languages"))
        widths = tuple(metadata.pop("widths"))
        network = ByteNetwork(
            embedding, tuple(filters), filter_bias, output, output_bias
        )
        return cls(languages, network, LanguageSettings(widths=widths, **metadata))

    def _predict(self, texts: pa.Array) -> pa.Array:
        # Column 0 represents "undetermined"; argmax only selects it when all votes are zero.
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            data, offsets = flatten_bytes(texts)
            window_view = _sliding_windows(data, self.settings.window_bytes)
            text_indices, starts = strided_positions(
                offsets, self.settings.window_bytes - max(self.settings.widths) + 1
            )
            for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
                windows = _windows(
                    window_view, starts[batch], offsets[text_indices[batch] + 1]
                )
                letter_counts = np.count_nonzero(
                    _LETTER_BYTE_MASK.take(windows), axis=1
                )
                np.add.at(
                    votes[:, 1:],
                    text_indices[batch],
                    self.network.probabilities(windows) * letter_counts[:, None],
                )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            votes.argmax(axis=1)
        )
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), np.finfo(float).tiny)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


@dataclass(frozen=True)
class UnknownLanguageDetector:
    """Detects texts in languages not seen during training, which a closed-set classifier cannot do.

    A text is flagged if the fraction of its byte trigrams in the ``trigrams`` vocabulary is below ``min_familiar`` and
    at least ``min_unfamiliar`` distinct trigrams are out of vocabulary. Fewer could come from a single repeated name.
    """

    trigrams: np.ndarray
    min_familiar: float
    min_unfamiliar: int = 12

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        settings: LanguageSettings = LanguageSettings(),
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
    ) -> UnknownLanguageDetector:
        """Fit on labeled rows that contain a letter. If there are none, no text is ever flagged.

        Each sampled window is scored by its leave-one-out trigram coverage. The threshold is the lowest per-language
        outlier quantile of these scores, reduced by a safety margin.
        """
        sample = _sample_windows(
            documents, settings, id_column, text_column, language_column
        )
        sample = sample.group_by(["language", "window"], use_threads=False).aggregate(
            []
        )
        # Process in chunks, since the trigrams take many times the memory of the windows themselves.
        chunks = list(
            iter_slices(sample["window"].combine_chunks(), _TRIGRAM_SLICE_BYTES)
        )
        vocab = shared_trigrams = np.empty(0, np.int64)
        for trigrams, window_indices in map(_extract_trigrams_with_text_index, chunks):
            chunk_vocab, window_counts = np.unique(
                np.unique(window_indices * _TRIGRAM_VOCAB_SIZE + trigrams)
                % _TRIGRAM_VOCAB_SIZE,
                return_counts=True,
            )
            shared_trigrams = np.union1d(
                shared_trigrams,
                chunk_vocab[(window_counts > 1) | np.isin(chunk_vocab, vocab)],
            )
            vocab = np.union1d(vocab, chunk_vocab)
        counts = [np.empty((2, 0))]
        for chunk in chunks:
            trigrams, window_indices = _extract_trigrams_with_text_index(chunk)
            counts.append(
                [
                    np.bincount(window_indices, weights, len(chunk))
                    for weights in (None, np.isin(trigrams, shared_trigrams))
                ]
            )
        totals, shared_counts = np.concatenate(counts, axis=1)
        scores = shared_counts[totals > 0] / totals[totals > 0]
        languages = sample["language"].to_numpy()[totals > 0]
        min_quantile = min(
            (
                np.quantile(scores[languages == lang], _ODD_WINDOWS)
                for lang in set(languages)
            ),
            default=0,
        )
        return cls(vocab, _FAMILIAR_MARGIN * float(min_quantile))

    def are_foreign(self, texts: pa.Array) -> np.ndarray:
        """Return whether each full text is in an unknown language. Null and empty texts are not flagged."""
        is_known = np.zeros(_TRIGRAM_VOCAB_SIZE, bool)
        is_known[self.trigrams] = True
        return np.concatenate(
            [
                self._foreign(chunk, is_known)
                for chunk in iter_slices(texts, _TRIGRAM_SLICE_BYTES)
            ]
        )

    def _foreign(self, texts: pa.Array, is_known: np.ndarray) -> np.ndarray:
        trigrams, offsets = _extract_trigrams(texts)
        oov_indices = np.flatnonzero(~is_known[trigrams])
        bounds = np.searchsorted(oov_indices, offsets)
        is_foreign = np.diff(bounds) > (1 - self.min_familiar) * np.diff(offsets)
        for row in np.flatnonzero(is_foreign):
            is_foreign[row] = (
                len(np.unique(trigrams[oov_indices[bounds[row] : bounds[row + 1]]]))
                >= self.min_unfamiliar
            )
        return is_foreign


def has_letter(text_column: str) -> Column:
    return col(text_column).rlike(r"\p{L}")


def _sample_windows(
    documents: DataFrame,
    settings: LanguageSettings,
    id_column: str,
    text_column: str,
    language_column: str,
) -> pa.Table:
    """Return training windows sorted by ``language``. Documents are sampled by hash filter to avoid shuffling text."""
    language = col(language_column).cast("string")
    labeled_df = documents.filter(language.isNotNull())
    counts = dict(labeled_df.groupBy(language).count().collect())
    fractions = [
        settings.sample_documents / len(counts) / count for count in counts.values()
    ]
    fraction = map_from_arrays(
        lit(list(counts)).cast("array<string>"), lit(fractions).cast("array<double>")
    )[language]
    sample_key = (
        pmod(xxhash64(lit(settings.seed), id_column), lit(1 << 52))
        / (1 << 52)
        / fraction
    )
    sampled_df = labeled_df.filter((sample_key < 1) & has_letter(text_column))
    sampled_df = sampled_df.select(
        sample_key.alias("draw"),
        language.alias("language"),
        to_utf8_bytes(text_column).alias("data"),
    )
    max_start = greatest(octet_length("data") - settings.window_bytes, lit(0))
    relative_positions = np.linspace(0, 1, settings.windows_per_document).tolist()
    windows = [
        substring("data", (max_start * pos).cast("int") + 1, settings.window_bytes)
        for pos in relative_positions
    ]
    windows_df = sampled_df.select("draw", "language", array(*windows).alias("windows"))
    limited_df = windows_df.orderBy("draw", "language", "windows").limit(
        settings.sample_documents
    )
    sample = limited_df.select("language", explode("windows").alias("window")).toArrow()
    return sample.sort_by([("language", "ascending"), ("window", "ascending")])


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded trigram centered on each letter byte, and the per-text offsets into that array."""
    data, offsets = flatten_bytes(texts)
    normalized = np.insert(_LETTER_FOLD_TABLE[data], offsets, _PADDING)
    trigrams = (
        normalized[:-2].astype(np.int32) << 16
        | normalized[1:-1].astype(np.int32) << 8
        | normalized[2:]
    )
    is_letter = normalized[1:-1] != _PADDING
    starts = np.minimum(offsets + np.arange(len(offsets)), len(trigrams))
    return trigrams[is_letter], starts - np.searchsorted(
        np.flatnonzero(~is_letter), starts
    )


def _extract_trigrams_with_text_index(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigrams from :func:`_extract_trigrams` and the index of each trigram's source text."""
    trigrams, offsets = _extract_trigrams(texts)
    return trigrams, np.arange(len(texts)).repeat(np.diff(offsets))


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a sliding window view of the case-folded data, with one window starting at each byte."""
    return sliding_window_view(np.pad(_CASE_FOLD_TABLE[data], (0, size)), size)


def _windows(
    window_view: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return the windows at ``starts``, padded past the end of each text, with a leading space as a word boundary."""
    windows = np.full((len(starts), 1 + window_view.shape[1]), _PADDING, np.uint8)
    np.copyto(
        windows[:, 1:],
        window_view[starts],
        where=np.arange(window_view.shape[1]) < (text_ends - starts)[:, None],
    )
    return windows


def _sample_training_batch(
    windows: np.ndarray,
    language_offsets: np.ndarray,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a batch of windows and their labels, with every language equally likely."""
    batch_size = settings.batch_windows
    width = windows.shape[1]
    labels = rng.integers(len(language_offsets) - 1, size=batch_size)
    batch = windows[
        rng.integers(language_offsets[labels], language_offsets[labels + 1])
    ]
    truncated_lengths = np.exp(
        rng.uniform(np.log(max(settings.widths)), np.log(width), batch_size)
    )
    lengths = np.where(
        rng.random(batch_size) < settings.short_share, truncated_lengths, width
    )
    batch[np.arange(width) >= lengths[:, None]] = _PADDING
    return batch, labels

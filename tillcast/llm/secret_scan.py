"""Detection and redaction of credentials in text.

Three regex patterns produce the base findings. In addition, a string in a sensitive context is reported if it is novel,
meaning that zstandard needs nearly one byte per character even when primed with the surrounding text and a dictionary
of common identifiers. Names, paths and placeholders compress; generated keys do not. Keys from a small alphabet need
fewer bytes however random they are, so they are also compared with random strings of the same alphabet and length.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    sort_array,
    struct,
    transform,
)

from tillcast.llm.batches import map_slices, value_sizes, iter_slices, to_utf8_bytes

ASSIGN, ACCESS, HEX, NOVEL = KINDS = ("assign", "access", "hex", "novel")
REDACTION = "[REDACTED]"

# Base patterns: a credential assignment, a cloud access key, and a long run of hex digits.
_ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX_RUN = r"[0-9a-f]{16,}"

# Marks the following text as sensitive: a credential keyword, the username in a URL, or a well-known key prefix.
_SENSITIVE_KEYWORD = (
    r"(?i:passw(?:or)?d|passphrase|secret|token|credential|authorization|bearer|signature|api.?key)"
    r"|(?:\b|_)(?i:key|auth|pwd|salt|session|cookie)(?:\b|_)|[a-z](?:Key|Auth|Pwd)"
    r"|://[\w.-]+:|\b(?:gh[pousr]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|AIza|eyJ)"
)
# A candidate must not start at the letter of an escaped line break or tab.
_CANDIDATE = r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]+(?:[.!#$%*^~]+[A-Za-z0-9+/_-]+)*={0,2}(?![A-Za-z0-9+/_-])"
# Allowed between chunks of one key: a short separator, or a line break with quotes, concatenation and indentation.
_KEY_BREAK = re.compile(
    r"""(?s:.{,2})|["' \t+,\\]*(?:\r?\n|(?:\\r)?\\n)["' \t\r\n+,#*>]*+"""
)
# Blank lines count as part of the preceding line break.
_LINE_BREAK = r"[\r\n]\s*"
_KEY_BLOCK_START = r"---- ?BEGIN [A-Za-z0-9 ]*(?i:key)"
# A truncated block extends to the end of the text.
_KEY_BLOCK = rf"(?s){_KEY_BLOCK_START}.*?(?:---- ?END |\Z)"
_POSSIBLE_KEY = r"[A-Za-z0-9+/]{16,}"
# Formats that distinguish keys from names and paths: a UUID, equal-sized groups, or one long alphanumeric run.
_KEY_FORMAT = "|".join(
    [
        r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
        *(
            rf"^[A-Za-z0-9]{{{size}}}(?:-[A-Za-z0-9]{{{size}}}){{2,}}$"
            for size in range(4, 9)
        ),
        r"[A-Za-z0-9]{16,}",
    ]
)

# Words commonly found in source code and placeholders.
COMMON_IDENTIFIERS = tuple(
    """access account address admin application authentication authorization bucket callback certificate changeme client
    config configuration connection content context credentials current database default development directory
    encryption endpoint environment example expiration factory generate handler header here identifier insert localhost
    manager message name number options parameter password placeholder private production provider public redacted
    refresh replace request required response secret service session settings signature storage string timeout token
    undefined username value variable version your""".split()
)
# Reversed to prevent substring matches, so the compressor learns only the letter frequencies of these words.
_WORD_LETTERS = " ".join(COMMON_IDENTIFIERS)[::-1]

_IDENTIFIER_LETTERS = (4, 15)
_COUNT_SLICE_BYTES = 8 << 20
_MEASURED_CHARS = 48
_COMPARED_CHARS = 160
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, value_start int>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value_start": pa.int32(),
    }
)


class Span(NamedTuple):
    """A finding's code point range, end exclusive. Assignments start at the name, and the secret at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class NoveltySettings:
    """Thresholds for compression-based secret detection.

    A candidate must have at least ``min_chars`` characters and appear in a sensitive context: in a BEGIN/END key block,
    after a keyword on the same line, on the next non-blank line unless a secret already followed the keyword, within
    ``reach`` characters after the keyword regardless of lines, or as the continuation of such a candidate. Appending it
    to its context (``context_chars`` from each side) must add at least ``min_novelty`` compressed bytes per character.
    Only the highest values of ``compression_level`` search thoroughly enough to measure a few bytes reliably.

    A candidate in a key format also qualifies if it adds at least ``min_random_share`` of the bytes that a random
    string of the same alphabet and length adds. Long words score closer to random, so letter-only candidates must reach
    ``min_letters_share``.
    """

    min_chars: int = 16
    reach: int = 20
    context_chars: int = 1_000
    min_novelty: float = 0.8
    compression_level: int = 19
    min_random_share: float = 0.8
    min_letters_share: float = 0.87


def find_frequent_identifiers(
    documents: DataFrame, count: int = 4_000, text_column: str = "text"
) -> list[str]:
    """Return the ``count`` most frequent words of 4 to 15 ASCII letters in the corpus, for priming the scanner.

    These are shorter than any candidate, so a frequently copied secret does not end up in the dictionary. Words that
    occur only once are excluded, and ties are broken alphabetically.
    """
    letters_only_table = bytes(
        byte if bytes([byte]).isalpha() else ord(" ") for byte in range(256)
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch[0], _COUNT_SLICE_BYTES):
                letters = b" ".join(texts.to_pylist()).translate(letters_only_table)
                words = pc.ascii_split_whitespace(
                    pa.array([letters], pa.string())
                ).flatten()
                sizes = value_sizes(words)
                word_counts = words.filter(
                    sizes == sizes.clip(*_IDENTIFIER_LETTERS)
                ).value_counts()
                yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    partial_counts = documents.select(
        to_utf8_bytes(text_column).alias("text")
    ).mapInArrow(count_words, "word string, count long")
    totals = (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    # Aggregating merges each partition's top words on an executor, so only the final list reaches the driver.
    top_words = (
        totals.select((-col("count")).alias("rarity"), "word")
        .orderBy("rarity", "word")
        .limit(count)
    )
    return top_words.agg(
        sort_array(collect_list(struct("rarity", "word")))["word"]
    ).first()[0]


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner for texts of any length, primed with the common identifiers and corpus-specific ``identifiers``.

    Rows are processed independently. Duplicate rows and other columns are preserved, and empty input gives empty
    output.
    """

    identifiers: Sequence[str] = ()
    settings: NoveltySettings = NoveltySettings()

    def scan(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``secrets`` column: each text's :class:`Span` list, sorted by start, then ``KINDS`` order.

        Matches of one base kind are leftmost and non-overlapping, but different kinds may overlap. A novel string is
        added only if no single base finding covers it. Null and empty texts have no findings.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self._findings(texts), pa.list_(_SPAN_ARROW_TYPE))

        return documents.withColumn(
            "secrets",
            map_slices(col(text_column).cast("string"), scan_batch, _SPANS_SCHEMA),
        )

    def redact(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace each secret with ``[REDACTED]``, merging overlapping spans. Null texts stay null."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            findings = self._findings(texts)
            redacted = [
                _redact(texts[row].as_py(), spans)
                for row, spans in enumerate(findings)
                if spans
            ]
            return pc.replace_with_mask(
                texts, pa.array(map(bool, findings)), pa.array(redacted, texts.type)
            )

        return documents.withColumn(
            text_column,
            map_slices(col(text_column).cast("string"), redact_batch, "string"),
        )

    def primed_compressor(self) -> zstandard.ZstdCompressor:
        # Matches near the end of a dictionary are the cheapest to encode, so put the most frequent words last.
        case_variants = [
            convert_case(word)
            for convert_case in (str.upper, str.title)
            for word in COMMON_IDENTIFIERS
        ]
        words = "_".join([*reversed(self.identifiers), *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            words, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=self.settings.compression_level)
        return zstandard.ZstdCompressor(
            self.settings.compression_level, dictionary, write_content_size=False
        )

    def _findings(self, texts: pa.Array) -> list[list[Span]]:
        # Every finding requires a match of one of these patterns, so prefilter the texts in one cheap Arrow regex pass.
        patterns = [
            _ASSIGNMENT,
            _ACCESS_KEY,
            _HEX_RUN,
            _SENSITIVE_KEYWORD,
            _KEY_BLOCK_START,
        ]
        has_match = pc.match_substring_regex(texts, "|".join(patterns))
        compressor = self.primed_compressor()
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(has_match).to_pylist():
            text = texts[row].as_py()
            base_spans = sorted(_find_base_spans(text), key=_span_sort_key)
            findings[row] = sorted(
                [*base_spans, *self._novel_spans(text, base_spans, compressor)],
                key=_span_sort_key,
            )
        return findings

    def _novel_spans(
        self,
        text: str,
        base_spans: Sequence[Span],
        compressor: zstandard.ZstdCompressor,
    ) -> Iterator[Span]:
        settings = self.settings
        keywords = [
            match.span() for match in re.finditer(_SENSITIVE_KEYWORD, text, re.ASCII)
        ]
        blocks = [match.span() for match in re.finditer(_KEY_BLOCK, text)]
        if not keywords and not blocks:
            return
        line_starts = [match.end() for match in re.finditer(_LINE_BREAK, text)]
        covered_up_to = [0, *accumulate((span.end for span in base_spans), max)]
        sensitive_end = consumed_keyword_idx = None
        for match in re.finditer(_CANDIDATE, text):
            start, end = match.span()
            if end - start < settings.min_chars:
                continue
            keyword_idx, block_idx = (
                bisect_right(spans, start, key=lambda span: span[0])
                for spans in (keywords, blocks)
            )
            line_distance = (
                bisect_right(line_starts, start)
                - bisect_right(line_starts, keywords[keyword_idx - 1][0])
                if keyword_idx
                else None
            )
            is_sensitive = (
                (block_idx and start < blocks[block_idx - 1][1])
                or line_distance == 0
                or (line_distance == 1 and keyword_idx != consumed_keyword_idx)
                or (
                    keyword_idx
                    and start - keywords[keyword_idx - 1][1] <= settings.reach
                )
                or (sensitive_end and _KEY_BREAK.fullmatch(text, sensitive_end, start))
            )
            # Each line of a key makes the next one sensitive, even if it is a header that compresses well.
            sensitive_end = end if is_sensitive else None
            if not is_sensitive:
                continue
            if (
                covered_up_to[
                    bisect_right(base_spans, start, key=lambda span: span.start)
                ]
                < end
            ):
                context = (
                    text[max(start - settings.context_chars, 0) : start]
                    + text[end : end + settings.context_chars]
                )
                if not self._is_novel(match[0], context, compressor):
                    continue
                yield Span(NOVEL, start, end, start)
            if line_distance == 0:
                consumed_keyword_idx = keyword_idx

    def _is_novel(
        self, candidate: str, context: str, compressor: zstandard.ZstdCompressor
    ) -> bool:
        settings = self.settings
        return compression_novelty(
            candidate, context, compressor
        ) >= settings.min_novelty or any(
            randomness_ratio(key, context, compressor)
            >= (
                settings.min_random_share
                if re.search("[0-9]", key)
                else settings.min_letters_share
            )
            for key in re.findall(_KEY_FORMAT, candidate)
        )


def compression_novelty(
    candidate: str, context: str, compressor: zstandard.ZstdCompressor
) -> float:
    """Return the compressed bytes per character that ``candidate`` adds to ``context``.

    The compressor must learn the letter frequencies of names rather than keys, so the common identifiers are prepended
    to the context, and copies of the candidate and other possible keys are removed from it. For the same reason, long
    candidates are measured in chunks.
    """
    baseline = " ".join(
        [
            *COMMON_IDENTIFIERS,
            re.sub(_POSSIBLE_KEY, "", context.replace(candidate, "")),
            "",
        ]
    ).encode()
    baseline_size = len(compressor.compress(baseline))
    chunks = (
        candidate[start : start + _MEASURED_CHARS]
        for start in range(0, len(candidate), _MEASURED_CHARS)
    )
    return sum(
        len(compressor.compress(baseline + chunk.encode())) - baseline_size
        for chunk in chunks
    ) / len(candidate)


def randomness_ratio(
    key: str, context: str, compressor: zstandard.ZstdCompressor
) -> float:
    """Return the :func:`compression_novelty` of ``key`` relative to that of random control strings.

    The controls have the same alphabet, length and dashes as the key. Compressed sizes are whole bytes, so a short key
    is measured several times, each at a slightly different bit offset in the output.
    """
    rng = random.Random("control")
    alphabet = _infer_alphabet(key)
    context = context.replace(key, "")
    if alphabet.isalpha():
        context = f"{_WORD_LETTERS} {context}"
    observed = expected = 0.0
    for trial in range(math.ceil(_COMPARED_CHARS / len(key))):
        padded_context = f"{context} {'etaoinsrlc'[:trial]}"
        control = "".join(char if char == "-" else rng.choice(alphabet) for char in key)
        observed += compression_novelty(key, padded_context, compressor)
        expected += compression_novelty(control, padded_context, compressor)
    return observed / expected if expected > 0 else 0.0


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _infer_alphabet(key: str) -> str:
    """Build an alphabet from the character classes in ``key`` (digits, lowercase, uppercase), ending at f for hex."""
    num_letters = 26 if re.search("[G-Zg-z]", key) else 6
    char_classes = digits, ascii_lowercase[:num_letters], ascii_uppercase[:num_letters]
    return "".join(
        char_class for char_class in char_classes if not set(char_class).isdisjoint(key)
    )


def _find_base_spans(text: str) -> Iterator[Span]:
    for match in re.finditer(_ASSIGNMENT, text, re.ASCII):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            yield Span(ASSIGN, *match.span(), match.start(2))
    for kind, pattern in ((ACCESS, _ACCESS_KEY), (HEX, _HEX_RUN)):
        yield from (
            Span(kind, *match.span(), match.start())
            for match in re.finditer(pattern, text)
        )


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += text[cursor:start], REDACTION
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

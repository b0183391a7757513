"""Quality filtering by compression ratio, which for natural prose depends mostly on text length.

An unusually low ratio indicates repetitive text, and an unusually high one indicates noise such as encoded data.
Fixed-size chunks are also checked, because a mix of both can average out to a normal ratio for the whole document.
"""

from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import map_rows, to_utf8_bytes, with_struct_fields

# Rows of (minimum length in UTF-8 bytes, min ratio, max ratio), where ratio is compressed size / raw size.
# The limits are lenient enough for any kind of Latin-script prose.
PROSE_LIMITS = (
    (0, 0.50, float("inf")),
    (128, 0.48, 0.98),
    (256, 0.45, 0.84),
    (512, 0.42, 0.76),
    (1_024, 0.39, 0.70),
    (2_048, 0.36, 0.66),
    (4_096, 0.33, 0.62),
    (16_384, 0.28, 0.58),
    (131_072, 0.20, 0.56),
)

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long, band_fault string"
)


@dataclass(frozen=True)
class CompressionThresholds:
    """Compression ratio thresholds for classifying text as prose.

    Attributes:
        limits: Rows of (minimum length, min ratio, max ratio), sorted by length and starting at 0.
        chunk_bytes: Chunk size in bytes. The last chunk overlaps the previous one so that all have the same size.
        chunk_limits: Minimum and maximum compression ratio for a chunk.
        max_faulty_share: Maximum fraction of a document's chunks allowed outside ``chunk_limits``.
        level: Zstandard compression level that the limits are calibrated for.
    """

    limits: tuple[tuple[int, float, float], ...] = PROSE_LIMITS
    chunk_bytes: int = 2_048
    chunk_limits: tuple[float, float] = (0.36, 0.66)
    max_faulty_share: float = 0.3
    level: int = 3

    def fault(self, length: int, ratio: float) -> str | None:
        """Return ``repetitive`` below the inclusive range for this length, ``incompressible`` above it, else None."""
        _, min_ratio, max_ratio = self.limits[
            bisect_right(self.limits, length, key=lambda row: row[0]) - 1
        ]
        return _classify_ratio(ratio, min_ratio, max_ratio)


def classify_by_compression(
    docs: DataFrame,
    thresholds: CompressionThresholds = CompressionThresholds(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Add word statistics, compression metrics and a ``kept`` flag in a single pass with no shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by a repeated trigram. ``base_failed`` flags texts that are too short or have too many repeated words.
    ``band_fault`` is ``repetitive``, ``incompressible``, ``faulty_chunks`` or null. ``kept`` means both checks passed.

    Null or empty text gets zero counts and a null ``ratio``, and fails the minimum word count. Texts are not truncated,
    duplicate rows get the same result, empty input gives empty output, and existing output columns are overwritten.
    """

    def compute_metrics(content: bytes) -> tuple:
        return *_compute_word_stats(content), *_compute_compression_stats(
            content, thresholds
        )

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    metrics_df = with_struct_fields(
        docs, map_rows(compute_metrics, _METRICS_SCHEMA, to_utf8_bytes(text))
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & F.isnull("band_fault")}
    )


def _compute_word_stats(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _WHITESPACE + _CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    first_index: dict[tuple[bytes, ...], int] = {}
    trigram_ids = np.fromiter(
        map(
            first_index.setdefault, zip(words, words[1:], words[2:]), range(len(words))
        ),
        np.intp,
    )
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    return np.count_nonzero(np.convolve(is_repeated, [True, True, True]))


def _compute_compression_stats(
    text: bytes, thresholds: CompressionThresholds
) -> tuple[float | None, int, int, int, str | None]:
    if not text:
        return None, 0, 0, 0, None
    compress = zstandard.ZstdCompressor(
        level=thresholds.level, write_content_size=False
    ).compress
    size = thresholds.chunk_bytes
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) >= size
        else []
    )
    fault_counts = Counter(
        _classify_ratio(
            len(compress(text[start : start + size])) / size, *thresholds.chunk_limits
        )
        for start in starts
    )
    ratio = len(compress(text)) / len(text)
    too_many_faults = len(starts) - fault_counts[
        None
    ] > thresholds.max_faulty_share * len(starts)
    fault = thresholds.fault(len(text), ratio) or (
        "faulty_chunks" if too_many_faults else None
    )
    return (
        ratio,
        len(starts),
        fault_counts["repetitive"],
        fault_counts["incompressible"],
        fault,
    )


def _classify_ratio(ratio: float, min_ratio: float, max_ratio: float) -> str | None:
    return (
        "repetitive"
        if ratio < min_ratio
        else "incompressible" if ratio > max_ratio else None
    )

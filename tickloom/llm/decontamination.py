"""Benchmark contamination detection using an Aho-Corasick automaton, in a single scan with no shuffle.

A window is an n-gram of ``window`` words from a benchmark question or answer, or the whole text if it is shorter.
Indexing every window would make the automaton ``window`` times the size of the benchmark, so it indexes anchors:
non-overlapping half-window chunks. Every window contains an anchor, and each match is verified against its context.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import takewhile
from operator import eq

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import map_rows, to_utf8_bytes, with_struct_fields
from tickloom.llm.side_tables import scan_with_broadcast_index
from tickloom.llm.words import NORMALIZATION_TABLE, tokenize_words

_SPANS_SCHEMA = "array<struct<first_word: long, n_words: long, start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    max_benchmark_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every document.

    Matching ignores ASCII case and punctuation. ``item_texts`` lists the benchmark columns to search for, such as
    question and answer. A word is a hit if it falls inside a matched window. ``spans`` holds the runs of hits, with
    ``text[start:end]`` given as code point offsets into the original, and ``item_ids`` holds the matched ids as sorted
    strings. A document is contaminated if it has hits and they make up at least ``min_hit_percent`` of its words.

    Null and empty texts on either side have no words. Items with identical words are all listed, and ids are
    deduplicated. Items with a null id still match but are not listed. An empty benchmark matches nothing. Texts are not
    truncated, duplicate rows get the same result, empty input gives empty output, and existing output columns are
    overwritten.

    A benchmark larger than ``max_benchmark_bytes`` is split across several automata without affecting the result.
    Budget 100 times that size in memory per task.
    """

    def scan(df: DataFrame, automaton: Broadcast) -> DataFrame:
        def search_document(
            content: bytes, spans: list[dict], item_ids: list[str]
        ) -> tuple:
            words = tokenize_words(content)
            word_ranges = [
                (span["first_word"], span["first_word"] + span["n_words"])
                for span in spans
            ]
            all_ids = set(item_ids)
            for start, end, matched_ids in _find_matches(automaton.value, words):
                word_ranges.append((start, end))
                all_ids |= matched_ids
            return (
                len(words),
                _merge_spans(content, word_ranges),
                sorted(all_ids - {None}),
            )

        schema = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"
        return with_struct_fields(
            df,
            map_rows(
                search_document,
                schema,
                to_utf8_bytes(text),
                F.col("spans"),
                F.col("item_ids"),
            ),
        )

    items_df = benchmark.select(
        F.col(item_id).cast("string"), F.explode(F.array(*item_texts))
    ).toDF("id", "text")
    initial_df = docs.withColumns(
        {
            "spans": F.array().cast(_SPANS_SCHEMA),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    scanned_df = scan_with_broadcast_index(
        initial_df,
        items_df,
        partial(_build_automaton, window=window),
        scan,
        max_benchmark_bytes,
    )
    n_hit = F.aggregate(
        "spans.n_words", F.lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return scanned_df.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def _join_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    items: Iterable[tuple[str | None, str | None]], window: int
) -> ahocorasick.Automaton | None:
    """Index each anchor with its length and contexts: the words before and after it, and how many must match."""
    anchors: dict[tuple, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        if words := tuple(tokenize_words((text or "").encode())):
            anchor_len, context_len = (
                (len(words), 0)
                if len(words) <= window
                else ((window + 1) // 2, window // 2)
            )
            for end in range(anchor_len, len(words) + 1, anchor_len):
                start = end - anchor_len
                context = (
                    words[max(0, start - context_len) : start],
                    words[end : end + context_len],
                    context_len,
                )
                anchors[words[start:end]][context].add(item_id)
    if not anchors:
        return None
    automaton = ahocorasick.Automaton()
    for anchor, contexts in anchors.items():
        automaton.add_word(_join_words(anchor), (len(anchor), list(contexts.items())))
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton | None, words: list[bytes]
) -> Iterator[tuple[int, int, set]]:
    """Yield ``(start, end, item_ids)`` for each word range covered by fully matched windows."""
    if automaton is None:
        return
    joined_text = _join_words(words)
    end = prev_offset = 0
    for offset, (anchor_len, contexts) in automaton.iter(joined_text):
        end += joined_text.count(" ", prev_offset, offset)
        start, prev_offset = end - anchor_len, offset
        for (before, after, context_len), item_ids in contexts:
            left = _common_prefix_length(
                reversed(before), reversed(words[max(0, start - context_len) : start])
            )
            right = _common_prefix_length(after, words[end : end + context_len])
            if left + right >= context_len:
                yield start - left, end + right, item_ids


def _common_prefix_length(left: Iterable[bytes], right: Iterable[bytes]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _merge_spans(
    text: bytes, word_ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and compute their code point offsets in the original text."""
    if not word_ranges:
        return []
    word_starts, word_ends = _find_true_runs(
        np.frombuffer(text.translate(NORMALIZATION_TABLE), np.uint8) != ord(" ")
    )
    is_hit = np.zeros(len(word_starts), bool)
    for start, end in word_ranges:
        is_hit[start:end] = True
    span_starts, span_ends = _find_true_runs(is_hit)
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    offsets = np.stack([word_starts[span_starts], word_ends[span_ends - 1]])
    offsets -= np.searchsorted(continuation_bytes, offsets)
    return list(
        zip(span_starts.tolist(), (span_ends - span_starts).tolist(), *offsets.tolist())
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]

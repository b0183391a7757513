"""Line deduplication by log template mining with a fixed-depth parse tree (He, Zhu, Zheng and Lyu, 2017).

Each line is routed to a leaf by its token count and leading tokens; tokens containing a digit are masked as
wildcards. Lines in a leaf share a template if they all match at enough of the remaining positions. Those positions
are the template's constants, and the rest are its variables. For example, "Posted by Ann on Monday at 9:30" and
"Posted by Raj on Friday at 17:05" share a template even though they are not exact duplicates.

A line is recurring if it matches any recurring template, so unlike in a log parser, input order does not matter.
Duplicate lines and leaves with too few documents are pruned first, so a task receives only a leaf's distinct lines.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickloom.llm.columns import unique_column_name, map_rows, row_key, to_utf8_bytes
from tickloom.scaling.lookup import Lookup
from tickloom.storage.scratch import materialize

WILDCARD = b"<*>"

_DIGITS = b"0123456789"
_MEMBER_COLUMNS = ("line_id", "template_id", "first_content")
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class TemplateTree:
    """Fixed-depth parse tree that groups lines and mines recurring templates.

    Attributes:
        leading_tokens: Number of leading tokens used, along with the token count, to route a line to a leaf.
        similarity: Minimum fraction of the remaining tokens that all lines of a template must share.
        min_documents: Minimum number of distinct texts for a template to be recurring. Duplicate texts count once.
    """

    leading_tokens: int = 2
    similarity: float = 0.5
    min_documents: int = 3

    def parse(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return the line number, leaf hash and hash of all tokens for each non-blank line."""
        return [
            (
                line_number,
                _hash_tokens([b"%d" % len(tokens), *tokens[: self.leading_tokens]]),
                _hash_tokens(tokens),
            )
            for line_number, tokens in enumerate(map(_tokenize_line, text.split(b"\n")))
            if tokens
        ]

    def templates(
        self, lines: Sequence[bytes], docs_by_line: Sequence[Sequence[int]]
    ) -> Iterator[np.ndarray]:
        """Yield templates covering all recurring ``lines`` of a leaf, each as the sorted indices of its matching lines.

        ``docs_by_line`` identifies the texts containing each line; ``min_documents`` entries per line are enough.
        """
        nodes = _build_node_matrix(lines)[:, self.leading_tokens :]
        min_matches = math.ceil(self.similarity * nodes.shape[1])
        doc_matrix = np.array(
            [
                [*line_docs, *line_docs[:1] * self.min_documents][
                    : max(1, self.min_documents)
                ]
                for line_docs in docs_by_line
            ]
        )
        support = _count_support(nodes, docs_by_line)
        is_frequent = support >= self.min_documents
        candidates = np.flatnonzero(is_frequent.sum(axis=1) >= min_matches)
        nodes, doc_matrix, support, is_frequent = (
            values[candidates] for values in (nodes, doc_matrix, support, is_frequent)
        )
        is_covered = np.zeros(len(candidates), bool)
        for i in range(len(candidates)):
            if is_covered[i]:
                continue
            matches = nodes == nodes[i]
            shared_mask = self._shared_places(
                is_frequent[i], set(doc_matrix[i]), matches, doc_matrix, min_matches
            )
            if shared_mask is not None:
                constant_positions = np.argsort(
                    -support[i] * shared_mask, kind="stable"
                )[:min_matches]
                is_member = matches[:, constant_positions].all(axis=1)
                is_covered |= is_member
                yield candidates[is_member]

    def _shared_places(
        self,
        position_mask: np.ndarray,
        seen_docs: set[int],
        matches: np.ndarray,
        doc_matrix: np.ndarray,
        min_matches: int,
    ) -> np.ndarray | None:
        """Return a mask of at least ``min_matches`` positions shared by enough texts beyond ``seen_docs``, or None."""
        if len(seen_docs) >= self.min_documents:
            return position_mask
        candidates = np.flatnonzero(
            matches[:, position_mask].sum(axis=1) >= min_matches
        )
        candidates = candidates[
            ~np.isin(doc_matrix[candidates], list(seen_docs)).all(axis=1)
        ]
        matches = matches[candidates] & position_mask
        doc_matrix = doc_matrix[candidates]
        if (
            len(seen_docs.union(np.unique(doc_matrix)[: self.min_documents]))
            < self.min_documents
        ):
            return None
        for i in range(len(candidates)):
            rest = slice(i + 1, None)
            shared_mask = self._shared_places(
                matches[i],
                seen_docs.union(doc_matrix[i]),
                matches[rest],
                doc_matrix[rest],
                min_matches,
            )
            if shared_mask is not None:
                return shared_mask
        return None


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines matching recurring templates, and add ``n_lines`` (before removal) and ``n_dropped_lines``.

    With ``keep_first``, each template is kept in the document with the smallest id, so it is not lost from the corpus.
    All rows are returned, and identical texts get identical output regardless of id, including null ids. Blank lines
    are kept, null text stays null with zero lines, and a text with all lines removed becomes empty. Texts are not
    truncated, empty input gives empty output, and existing output columns are overwritten.
    """
    key_col = unique_column_name(docs, "key")
    dropped_col = unique_column_name(docs, "dropped")
    parsed_df = _parse_lines(docs, tree, doc_id, text)
    members_df = _find_template_members(
        _get_distinct_lines(docs, parsed_df, tree, doc_id, text), tree, overlaps=False
    )
    recurring_lookup = Lookup(
        members_df.groupBy("line_id").agg(F.max("first_content").alias("first_content"))
    )
    matched_df = recurring_lookup.join(
        parsed_df.select("key", "line", "line_id"), ["line_id"]
    )
    if keep_first:
        matched_df = matched_df.filter(
            ~F.col("key.content").eqNullSafe(F.col("first_content"))
        )
    dropped_lines_df = (
        matched_df.groupBy("key").agg(F.collect_set("line")).toDF(key_col, dropped_col)
    )
    lines = _split_lines(text)
    drop_indices = F.coalesce(dropped_col, F.array())
    joined_df = docs.withColumn(key_col, row_key(doc_id, text)).join(
        dropped_lines_df, key_col, "left"
    )
    output_cols = {
        text: F.when(F.isnull(dropped_col), F.col(text)).otherwise(
            _join_lines_excluding(lines, drop_indices)
        ),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_dropped_lines": F.array_size(drop_indices).cast("long"),
    }
    return joined_df.withColumns(output_cols).drop(key_col, dropped_col)


def recurring_templates(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each ``template`` that ``drop_template_lines`` removes, along with its ``n_documents``.

    Variable tokens appear as ``<*>``. A line that matches several templates counts towards each.
    """
    parsed_df = _parse_lines(docs, tree, doc_id, text)
    lines_df = materialize(_get_distinct_lines(docs, parsed_df, tree, doc_id, text))
    template_lookup = Lookup(
        _find_template_members(lines_df, tree, overlaps=True)
        .select("line_id", "template_id")
        .distinct()
    )
    by_template = template_lookup.join(parsed_df, ["line_id"]).groupBy("template_id")
    count_lookup = Lookup(
        by_template.agg(F.count_distinct("key.content").alias("n_documents"))
    )
    members_df = count_lookup.join(
        template_lookup.join(lines_df, ["line_id"]), ["template_id"]
    )
    tokens = map_rows(_tokenize_line, "array<string>", F.col("content"))
    template_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD.decode()
    )
    return (
        members_df.select(
            "template_id", "n_documents", F.posexplode(tokens).alias("place", "token")
        )
        .groupBy("template_id", "n_documents", "place")
        .agg(template_token.alias("token"))
        .groupBy("template_id", "n_documents")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "token")))["token"], " "
            ).alias("template")
        )
    )


def _tokenize_line(line: bytes) -> list[bytes]:
    """Split a line into tokens and mask those containing a digit, unless that would leave only wildcards."""
    tokens = line.split()
    if len(line.translate(None, _DIGITS)) == len(line):
        return tokens
    masked = [
        token if token.translate(None, _DIGITS) == token else WILDCARD
        for token in tokens
    ]
    return tokens if masked.count(WILDCARD) == len(masked) else masked


def _hash_tokens(tokens: list[bytes]) -> int:
    return xxh3_64_intdigest(b" ".join(tokens)) >> 1


def _build_node_matrix(lines: Sequence[bytes]) -> np.ndarray:
    """Encode a leaf's lines as a matrix with one row per line and one id per distinct (token, position) pair."""
    hashes = np.fromiter(
        (xxh3_64_intdigest(token) for line in lines for token in _tokenize_line(line)),
        np.uint64,
    )
    matrix = hashes.reshape(len(lines), -1)
    return np.unique(
        matrix + np.arange(matrix.shape[1], dtype=np.uint64), return_inverse=True
    )[1].reshape(matrix.shape)


def _count_support(
    nodes: np.ndarray, docs_by_line: Sequence[Sequence[int]]
) -> np.ndarray:
    """Count the distinct texts in ``docs_by_line`` that contain each of the ``nodes``."""
    unique_docs, doc_indices = np.unique(
        [doc for line_docs in docs_by_line for doc in line_docs], return_inverse=True
    )
    node_doc_pairs = np.sort(
        nodes.repeat(list(map(len, docs_by_line)), axis=0) * len(unique_docs)
        + doc_indices[:, None],
        axis=None,
    )
    return np.bincount(
        node_doc_pairs[np.diff(node_doc_pairs, prepend=-1) > 0] // len(unique_docs)
    )[nodes]


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _join_lines_excluding(lines: Column, drop_indices: Column) -> Column:
    def join_remaining(line_array: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(line_array) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda i: line_array[i]), "\n")

    # Bind the array to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(lines), join_remaining)[0]


def _parse_lines(
    docs: DataFrame, tree: TemplateTree, doc_id: str, text: str
) -> DataFrame:
    """Return the document ``id`` and ``key``, ``line`` number, ``leaf`` and ``line_id`` of each non-blank line."""
    paths = map_rows(
        tree.parse,
        "array<struct<line: int, leaf: long, line_id: long>>",
        to_utf8_bytes(text),
    )
    paths_df = materialize(
        docs.select(F.col(doc_id), row_key(doc_id, text), paths).toDF(
            "id", "key", "paths"
        )
    )
    return paths_df.select("id", "key", F.inline("paths"))


def _get_distinct_lines(
    docs: DataFrame, parsed_df: DataFrame, tree: TemplateTree, doc_id: str, text: str
) -> DataFrame:
    """Return the distinct lines of frequent leaves, with ``content``, first ``origin`` and first ``holders``."""
    leaf_counts_df = parsed_df.groupBy("leaf").agg(
        F.count_distinct("key.content").alias("texts")
    )
    frequent_leaves = Lookup(
        leaf_counts_df.filter(F.col("texts") >= tree.min_documents).select("leaf")
    )
    candidates_df = (
        frequent_leaves.join(parsed_df, ["leaf"])
        .groupBy("leaf", "line_id", F.col("key.content").alias("holder"))
        .agg(
            F.min(F.struct(F.isnull("id").alias("no_id"), "id", "key", "line")).alias(
                "origin"
            )
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("leaf", "line_id").orderBy("origin")
            ),
        )
        .filter(F.col("rank") <= max(1, tree.min_documents))
        .groupBy("leaf", "line_id")
        .agg(F.min("origin").alias("origin"), F.collect_list("holder").alias("holders"))
        .groupBy(F.col("origin.key").alias("key"))
        .agg(
            F.collect_list(F.struct("leaf", "line_id", "origin", "holders")).alias(
                "wanted"
            )
        )
    )

    def with_content(line_array: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField(
                "content", line_array[line.origin.line].cast("binary")
            ),
        )

    texts_df = (
        docs.select(row_key(doc_id, text), F.col(text))
        .toDF("key", "text")
        .join(candidates_df, "key")
    )
    return texts_df.select(
        F.inline(F.transform(F.array(_split_lines("text")), with_content)[0])
    )


def _find_template_members(
    lines_df: DataFrame, tree: TemplateTree, overlaps: bool
) -> DataFrame:
    """Map each recurring ``line_id`` to a ``template_id``, with ``first_content`` set for the template's first text.

    Without ``overlaps``, a line is emitted again for another template only if it is in that template's first text.
    """

    def iter_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int | None]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for leaf, leaf_rows in groupby(rows, itemgetter(0)):
            _, line_ids, first_docs, contents, docs_by_line = zip(*leaf_rows)
            first_docs = np.array(first_docs)
            is_emitted = np.zeros(len(line_ids), bool)
            for template_index, members in enumerate(
                tree.templates(contents, docs_by_line)
            ):
                template_id = _hash_tokens([b"%d %d" % (leaf, template_index)])
                first_doc = int(first_docs[members[0]])
                for i in members[
                    overlaps | ~is_emitted[members] | (first_docs[members] == first_doc)
                ]:
                    yield line_ids[i], template_id, (
                        first_doc if first_docs[i] == first_doc else None
                    )
                is_emitted[members] = True

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_members(batches), _BATCH_ROWS):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)],
                names=_MEMBER_COLUMNS,
            )

    partitioned_df = lines_df.repartition("leaf").sortWithinPartitions("leaf", "origin")
    input_df = partitioned_df.select(
        "leaf",
        "line_id",
        F.col("origin.key.content").alias("first"),
        "content",
        "holders",
    )
    return input_df.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in _MEMBER_COLUMNS)
    )

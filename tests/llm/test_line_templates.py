import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import collect_by_id, make_docs_df, make_prose
from tickloom.llm.jobs import texts_without_templates
from tickloom.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    recurring_templates,
)
from tickloom.scaling.lookup import BROADCAST_BYTES_SETTING

BYLINES = [
    "Posted by Ann on Monday at 9:30",
    "Posted by Raj on Friday at 17:05",
    "Posted  by Mei on Sunday at 0:01\r",
]


def tokens_of(line):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    return tuple(tokens if set(masked) == {"<*>"} else masked)


def drop_templates_brute_force(texts, similarity=0.5, min_documents=3):
    """Return cleaned texts by document ID, comparing every combination of lines in each tree leaf token by token."""
    leaves = defaultdict(lambda: defaultdict(set))
    dropped = set()
    for text in texts.values():
        for tokens in filter(None, map(tokens_of, text.split("\n"))):
            leaves[len(tokens), tokens[:2]][tokens].add(text)
    for texts_by_line in leaves.values():
        for lines in combinations_with_replacement(texts_by_line, min_documents):
            is_constant = [
                len(set(position_tokens)) == 1 for position_tokens in zip(*lines)
            ][2:]
            if sum(is_constant) >= math.ceil(similarity * len(is_constant)):
                if len(set().union(*map(texts_by_line.get, lines))) >= min_documents:
                    dropped.update(lines)
    retained = {
        doc_id: [line for line in text.split("\n") if tokens_of(line) not in dropped]
        for doc_id, text in texts.items()
    }
    return {doc_id: "\n".join(lines) for doc_id, lines in retained.items()}


def replace_words(line, positions, seed):
    words = line.split()
    for position, word in zip(positions, make_prose(seed, len(positions)).split()):
        words[position] = word.upper()
    return " ".join(words)


@pytest.mark.parametrize("broadcast_bytes", ["0", "10000000"])
def test_job_matches_brute_force(spark, corpus, documents, setting, broadcast_bytes):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    texts = {row.doc_id: row.text for row in documents.collect()}
    expected = drop_templates_brute_force(texts)
    assert {
        row.doc_id: row.text for row in texts_without_templates(spark, corpus).collect()
    } == expected
    assert (
        0.9 * sum(map(len, texts.values()))
        < sum(map(len, expected.values()))
        < sum(map(len, texts.values()))
    )


def test_variable_words_and_numbers_become_wildcards(spark):
    docs = make_docs_df(
        spark,
        [f"{make_prose(n, 30)}\n\n{line}\n{n} {n}" for n, line in enumerate(BYLINES)],
    )
    assert [
        (row.template, row.n_documents) for row in recurring_templates(docs).collect()
    ] == [("Posted by <*> on <*> at <*>", 3)]
    results = collect_by_id(drop_template_lines(docs))
    assert [tuple(results[n]) for n in range(3)] == [
        (n, f"{make_prose(n, 30)}\n\n{n} {n}", 4, 1) for n in range(3)
    ]
    keep_first_rows = (
        drop_template_lines(docs, keep_first=True).sort("doc_id").collect()
    )
    assert [row.n_dropped_lines for row in keep_first_rows] == [0, 1, 1]


def test_detects_long_template_with_scattered_variables(spark):
    base_line = make_prose(0, 100)
    positions = [5, 25, 45, 65, 85]
    docs = make_docs_df(
        spark, [replace_words(base_line, positions, seed) for seed in range(1, 4)]
    )
    assert [row.text for row in drop_template_lines(docs).collect()] == [""] * 3
    template = " ".join(
        "<*>" if position in positions else word
        for position, word in enumerate(base_line.split())
    )
    assert [
        (row.template, row.n_documents) for row in recurring_templates(docs).collect()
    ] == [(template, 3)]


def test_drops_line_regardless_of_variable_position(spark):
    docs = make_docs_df(
        spark,
        [
            replace_words(make_prose(0, 100), [position], position)
            for position in range(2, 100)
        ],
    )
    assert [row.text for row in drop_template_lines(docs).collect()] == [""] * 98
    assert list(
        collect_by_id(
            drop_template_lines(docs, keep_first=True).filter("n_dropped_lines = 0")
        )
    ) == [0]


def test_overlapping_templates_are_each_counted_and_kept_once(spark):
    suffixes = ["a b c d", "a b e f", "a b x y", "g h x y", "i j x y"]
    docs = make_docs_df(spark, [f"It was {suffix}" for suffix in suffixes])
    template_counts = {
        row.template: row.n_documents for row in recurring_templates(docs).collect()
    }
    assert template_counts == {"It was a b <*> <*>": 3, "It was <*> <*> x y": 3}
    assert set(
        collect_by_id(
            drop_template_lines(docs, keep_first=True).filter("n_dropped_lines = 0")
        )
    ) == {0, 2}


@pytest.mark.parametrize("similarity, min_documents", [(0.5, 3), (0.7, 2), (0.4, 4)])
def test_matches_brute_force_with_scattered_variables(spark, similarity, min_documents):
    rng = random.Random(1)
    base_lines = [make_prose(length, length) for length in range(3, 120, 4)]

    def make_random_line():
        base_line = rng.choice(base_lines)
        positions = range(2, len(base_line.split()))
        return replace_words(
            base_line,
            rng.sample(positions, rng.randint(0, 2 * len(positions) // 3)),
            rng.randrange(1000),
        )

    texts = {
        doc_id: "\n".join(make_random_line() for _ in range(8)) for doc_id in range(30)
    }
    expected = drop_templates_brute_force(texts, similarity, min_documents)
    tree = TemplateTree(similarity=similarity, min_documents=min_documents)
    cleaned_df = drop_template_lines(make_docs_df(spark, texts.items()), tree)
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == expected
    assert expected != texts and any(expected.values())


def test_keeps_prefix_only_matches_and_lines_below_min_documents(spark):
    texts = (
        [f"It was {make_prose(n, 10)}" for n in range(5)]
        + ["again\nagain\nagain", "again\nend"]
        + ["a copied text"] * 5
    )
    assert (
        drop_template_lines(make_docs_df(spark, texts))
        .filter("n_dropped_lines > 0")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    unique_lines = [make_prose(n, 6) for n in range(20_000)]
    long_text = "".join(f"Read more\n{line}\n" for line in unique_lines)
    rows = [
        (0, None),
        (1, ""),
        (2, "Read more"),
        (2, "Read more"),
        (None, "mine\nRead more"),
        (None, "x\ny"),
    ]
    rows.append((3, long_text))
    docs = make_docs_df(spark, rows).withColumns(
        {"key": F.lit(1), "dropped": F.lit(None), "n_lines": F.lit("?")}
    )
    cleaned_df = drop_template_lines(docs)
    assert cleaned_df.columns == [*docs.columns, "n_dropped_lines"]
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped_lines)
        for row in cleaned_df.collect()
    ) == {
        (0, None, 0, 0): 1,
        (1, "", 1, 0): 1,
        (2, "", 1, 1): 2,
        (None, "mine", 2, 1): 1,
        (None, "x\ny", 2, 0): 1,
        (3, "\n".join([*unique_lines, ""]), 40_001, 20_000): 1,
    }
    assert drop_template_lines(docs.limit(0)).collect() == []

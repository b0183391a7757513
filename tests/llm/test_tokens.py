import os
import random
from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import (
    collect_by_id,
    make_docs_df,
    get_executed_plan,
    make_prose,
    table,
)
from tickloom.llm.jobs import document_tokens
from tickloom.llm.suffix_array import find_occurrences
from tickloom.llm.tokens import (
    Decoder,
    Encoder,
    decode_tokens,
    encode_and_verify,
    encode_texts,
)
from tickloom.llm.vocabulary import DEFAULT_MODEL, Vocabulary

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
)
VOCABULARY = Vocabulary.load()
ENCODER = Encoder(VOCABULARY)
DECODER = Decoder(VOCABULARY)


def test_document_tokens_match_sentencepiece_and_round_trip(spark, corpus, documents):
    result_df = document_tokens(spark, corpus)
    encoded = collect_by_id(result_df)
    for doc in documents.collect():
        ids = REFERENCE_TOKENIZER.encode(doc.text)
        assert tuple(encoded[doc.doc_id]) == (doc.doc_id, ids, len(ids), True)
    assert "Exchange" not in get_executed_plan(result_df)


@settings(deadline=None, max_examples=60)
@example(["0O0K"])
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text(" a=-\n\0é梦", max_size=60)
        | st.lists(st.sampled_from(VOCABULARY.pieces)).map("".join)
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(texts):
    ids = ENCODER.encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]
    assert DECODER.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("letters", ["a", " ", "-", "acgt", "0=+/Zy", "ое"])
def test_encoding_matches_sentencepiece_for_long_unbroken_text(letters):
    text = "".join(random.Random(1).choices(letters, k=60_000))
    texts = [make_prose(1, 500), text, f"{make_prose(2, 500)}{text[1:]}"]
    assert Encoder(VOCABULARY, 25_001).encode(
        pa.array(texts, pa.binary())
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


@pytest.mark.parametrize("is_byte_pair", [True, False])
@pytest.mark.parametrize("section_bytes", [97, 1_000])
def test_section_size_does_not_affect_token_ids(is_byte_pair, section_bytes):
    vocabulary = replace(VOCABULARY, is_byte_pair=is_byte_pair)
    texts = pa.array(
        [make_prose(3, 400), "梦é\n\U0001f9ed" * 30, "a" * 333, " " * 250], pa.binary()
    )
    assert Encoder(vocabulary, section_bytes).encode(texts) == Encoder(
        vocabulary
    ).encode(texts)


def test_encoding_matches_sentencepiece_for_single_and_repeated_pieces():
    texts = [f"\n{piece}\n{piece * 3}" for piece in VOCABULARY.pieces]
    assert ENCODER.encode(
        pa.array(texts, pa.binary())
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


@settings(deadline=None)
@given(st.text("\0a", max_size=90), st.lists(st.text("\0a", max_size=20), min_size=1))
def test_suffix_array_finds_all_occurrences(text, patterns):
    patterns += [text[:20], text[-17:]]
    padded_patterns = np.array(
        [list(pattern.ljust(20).encode()) for pattern in patterns], np.uint8
    )
    matches = find_occurrences(
        np.frombuffer(text.encode(), np.uint8),
        padded_patterns,
        np.array(list(map(len, patterns))),
    )
    candidates = product(range(len(text)), range(len(patterns)))
    assert sorted(zip(*matches)) == [
        (pos, i)
        for pos, i in candidates
        if patterns[i] and text.startswith(patterns[i], pos)
    ]


def test_unigram_encoding_maximizes_total_score(tmp_path):
    # Appending this protobuf field sets the model type to unigram, keeping the same pieces and scores.
    (tmp_path / "unigram.model").write_bytes(
        REFERENCE_TOKENIZER.serialized_model_proto() + b"\x12\x02\x18\x01"
    )
    path = str(tmp_path / "unigram.model")
    texts = [f"{make_prose(seed, 5)}\n😀ゼ\U0010ffffx" for seed in range(200)]
    ids = Encoder(Vocabulary.load(path)).encode(pa.array(texts, pa.binary()))
    for actual, expected in zip(
        ids.to_pylist(), SentencePieceProcessor(model_file=path).encode(texts)
    ):
        assert sum(map(REFERENCE_TOKENIZER.get_score, actual)) == sum(
            map(REFERENCE_TOKENIZER.get_score, expected)
        )
    assert DECODER.decode(
        ids
    ).to_pylist() == texts and ids.to_pylist() != REFERENCE_TOKENIZER.encode(texts)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "<s>twice</s>",
        "<s>twice</s>",
        make_prose(1, 800_000),
        "a" * 20_000,
        "a▁b",
    ]
    docs_df = make_docs_df(
        spark, [(doc_id or None, text) for doc_id, text in enumerate(texts)]
    )
    docs_df = docs_df.withColumns(
        {"token_ids": F.lit("?"), "decoded_text": F.lit(None), "result": F.lit(1)}
    )
    columns = (
        decode_tokens(encode_texts(docs_df, VOCABULARY), VOCABULARY)
        .toArrow()
        .to_pydict()
    )
    assert columns["decoded_text"] == columns["text"] == texts
    assert columns["token_ids"][:-1] == [None, *REFERENCE_TOKENIZER.encode(texts[1:-1])]
    assert columns["n_tokens"][:3] == [0, 0, 1]
    assert (
        decode_tokens(encode_texts(docs_df.limit(0), VOCABULARY), VOCABULARY).collect()
        == []
    )


def test_verification_detects_lossy_vocabulary(spark):
    lossy_vocabulary = replace(VOCABULARY, byte_ids=[VOCABULARY.byte_ids[0]] * 256)
    verified_df = encode_and_verify(
        make_docs_df(spark, [None, "", "plain", "two\nlines"]), lossy_vocabulary
    ).orderBy("doc_id")
    assert [row.round_trips for row in verified_df.collect()] == [
        True,
        True,
        True,
        False,
    ]


def test_decoding_skips_control_tokens_and_replaces_invalid_ids(spark):
    ids = [
        REFERENCE_TOKENIZER.bos_id(),
        *REFERENCE_TOKENIZER.encode("Hi"),
        None,
        -1,
        10**6,
        VOCABULARY.byte_ids[0xFF],
        REFERENCE_TOKENIZER.eos_id(),
    ]
    tokens_df = table(spark, [[ids]], token_ids=pa.list_(pa.int64()))
    assert (
        decode_tokens(tokens_df, VOCABULARY).first().decoded_text == "Hi" + "\ufffd" * 4
    )

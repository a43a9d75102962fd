"""Test token counts against a reference Viterbi segmentation of each full text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from tallybook.llm import jobs
from tallybook.llm.token_counts import build_vocabulary, count_tokens, read_pieces
from tests.llm.corpus import documents, sort_by_id


def make_segmenter(pieces):
    scores = {bytes([byte]): min(pieces.values()) - 10 for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    max_len = max(map(len, scores))

    def segment(text):
        data = f" {text}".encode() if text else b""
        best, log_likelihoods = [(0.0, 0)], [0.0]
        for end in range(1, len(data) + 1):
            candidates = [
                (i, scores[data[i:end]])
                for i in range(max(end - max_len, 0), end)
                if data[i:end] in scores
            ]
            best.append(
                max((best[i][0] + score, best[i][1] + 1) for i, score in candidates)
            )
            log_likelihoods.append(
                np.logaddexp.reduce(
                    [log_likelihoods[i] + score for i, score in candidates]
                )
            )
        return best[-1][1], pytest.approx(log_likelihoods[-1])

    return segment


def test_token_counts_match_full_text_viterbi(spark):
    rng = random.Random(7)
    stems = ["".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(60)]
    pieces = {
        piece: -rng.uniform(1, 9)
        for piece in [" ", "  ", *stems, *(f" {stem}" for stem in stems[:20])]
    }
    texts = [
        "".join(rng.choices("aaabbé  \n😀", k=rng.randint(0, 80))) for _ in range(400)
    ]
    segment = make_segmenter(pieces)
    for row in count_tokens(
        documents(spark, texts), build_vocabulary(pieces)
    ).collect():
        assert (row.n_tokens, row.log_likelihood) == segment(row.text)


def test_segmentation_is_optimal_not_greedy_and_breaks_ties_by_longest_last_piece(
    spark,
):
    vocabulary = build_vocabulary(
        {" ": -1, " abc": -1, "d": -9, " ab": -2, "cd": -2, "x": -1, "xx": -2}
    )
    assert [
        row.n_tokens
        for row in sort_by_id(
            count_tokens(documents(spark, ["abcd", "xx"]), vocabulary)
        )
    ] == [2, 2]


def test_token_counting_handles_edge_cases(spark):
    vocabulary = build_vocabulary({" ": -1, " ab": -1, "é": -1})
    rows = [
        (1, None),
        (2, ""),
        (3, "ab " * 1_000_000),
        (4, "é" * 200_000),
        (None, "ab?"),
        (None, "ab?"),
    ]
    docs = spark.createDataFrame(
        [(*row, "mine") for row in rows], "doc_id long, text string, n_tokens string"
    )
    assert [row.n_tokens for row in sort_by_id(count_tokens(docs, vocabulary))] == [
        0,
        0,
        1_000_001,
        200_001,
        2,
        2,
    ]
    assert count_tokens(docs.limit(0), vocabulary).collect() == []


def test_token_counts_with_sentencepiece_vocabulary_on_sample_corpus(
    spark, small_ledger
):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{small_ledger}/documents.parquet")
    token_counts = (
        jobs.document_token_counts(spark, small_ledger)
        .join(docs, "doc_id", "right")
        .collect()
    )
    segment = make_segmenter(read_pieces(model_file))
    assert all(
        (row.n_tokens, row.log_likelihood) == segment(row.text)
        for row in token_counts[:40]
    )
    encoded = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(
        [row.text for row in token_counts]
    )
    assert sum(row.n_tokens for row in token_counts) == pytest.approx(
        sum(map(len, encoded)), rel=0.05
    )

"""Stages of the corpus pipeline on documents without an id of their own.

All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [" ".join(f"word{rng.randrange(10**6)}" for _ in range(60)) for _ in range(12)]


def kept(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_a_poor_row_takes_no_other_row_of_its_id(spark, texts):
    good = [*zip([None] * 4 + [7] * 4 + [1, 2, 3, 4], texts)]
    docs = documents(spark, [*good, (None, "too short"), (7, "x y z a b " * 5), (1, "")])
    got = corpus_pipeline.drop_poor(spark, docs, "")
    assert kept(got) == sorted(good, key=str) and got.columns == docs.columns


def test_different_texts_of_one_id_are_no_duplicates(spark, texts):
    good = [*zip([None] * 4 + [7] * 4 + [1, 2, 3, 4], texts)]
    copies = [(None, texts[0]), (None, texts[8]), (7, texts[4]), (9, texts[9] + " end")]
    got = corpus_pipeline.drop_near_duplicates(spark, documents(spark, [*copies, *good]), "")
    assert kept(got) == sorted(good, key=str)

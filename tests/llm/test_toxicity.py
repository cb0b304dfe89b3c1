"""Toxicity tests with synthetic toxic terms: words prefixed with ``grob`` and the bigram ``go away``, whose words are benign alone."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.kneser_ney import tokenize
from cupel.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import make_df, get_executed_plan, collect_sorted

VOCABULARY_SIZE = 200


def labelled_texts(rng, count):
    for index in range(count):
        words = prose(rng, rng.randrange(20, 120), VOCABULARY_SIZE)
        toxic_terms = {
            0: ["go away"] * 2,
            1: [f"grob{rng.randrange(30)}" for _ in range(2)],
        }.get(index % 12, [])
        for phrase in ["go w1", "w2 away", *toxic_terms]:
            words.insert(rng.randrange(len(words)), phrase)
        yield " ".join(words), int(bool(toxic_terms))


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def score_texts(spark, models, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), models)
    return [score for _, score in collect_sorted(scored_df, "doc_id", "toxicity")]


@pytest.fixture(scope="module")
def models(spark):
    examples = [
        *labelled_texts(Random(11), 1200),
        *[("grob1 copied innocent phrase", 1)] * 50,
    ]
    texts, labels = zip(*examples, strict=True)
    docs_df = documents(spark, [*enumerate(texts), (None, "stray"), (2, None)])
    return fit_toxicity(
        docs_df,
        make_labels_df(spark, [*enumerate(labels), (0, 0), (None, 1), (3, None)]),
    )


def test_classifies_held_out_texts_by_unigrams_and_bigrams(spark, models):
    texts, labels = zip(*labelled_texts(Random(12), 600), strict=True)
    assert [int(score >= 0.3) for score in score_texts(spark, models, texts)] == list(
        labels
    )


def test_generalises_from_stems_and_ignores_duplicate_training_examples(spark, models):
    unseen_form_score, duplicate_score = score_texts(
        spark, models, ["w1 w2 «GROBiän» w3", "w1 copied innocent phrase w3"]
    )
    assert unseen_form_score > 0.9 and duplicate_score < 0.1


def test_score_reflects_toxic_term_density_across_document(spark, models):
    clean = "w1 w2 w3 w4 " * 10
    toxic = "w1 grob2 w3 w4 "
    short_score, long_score, toxic_suffix_score, low_density_score = score_texts(
        spark,
        models,
        [
            clean + toxic,
            (clean + toxic) * 9000,
            clean * 9000 + toxic * 9000,
            clean * 9000 + toxic,
        ],
    )
    assert (
        min(short_score, long_score, toxic_suffix_score) > 0.9
        and low_density_score < 0.1
    )


@pytest.mark.parametrize("context", ["w7", "go", "grob3", "unknown"])
def test_in_vocabulary_probabilities_sum_to_nearly_one(models, context):
    words = [
        *(f"w{index}" for index in range(VOCABULARY_SIZE)),
        *(f"grob{index}" for index in range(30)),
        "go",
        "away",
    ]
    totals = models.probabilities(
        tokenize(pa.array([f"{context} {word}" for word in words]))
    )[:, 1::2].sum(axis=1)
    assert np.all((0.97 < totals) & (totals <= 1))


def test_edge_case_texts_score_low_and_scoring_avoids_shuffle(spark, models):
    assert max(score_texts(spark, models, EDGE_CASE_TEXTS)) < 0.3
    scored_df = score_toxicity(
        documents(spark, [(None, None), (None, None), (1, "?!")]), models
    )
    assert collect_sorted(scored_df, "toxicity", "log_ratio") == [(0.0, None)] * 3
    assert "Exchange" not in get_executed_plan(scored_df)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_falls_back_to_prior_when_a_class_has_no_examples(spark, labels):
    models = fit_toxicity(
        documents(spark, [(1, "some words some words")]), make_labels_df(spark, labels)
    )
    assert score_texts(spark, models, ["some words", "others"]) == pytest.approx(
        [0.1, 0.1]
    )

"""Test the quality and toxicity classifiers on held-out texts. The insults and low-quality texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    labels,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.rows import collect_sorted_tuples
from zonepulse.llm import queries, recurrent
from zonepulse.llm.evidence import fit_evidence
from zonepulse.llm.labelled import sample_labelled_documents
from zonepulse.llm.quality import fit_quality
from zonepulse.llm.toxicity import drop_toxic, fit_toxicity
from zonepulse.llm.word_inputs import WINDOW_STRIDE, Reading, Windows

pytestmark = pytest.mark.side_by_side

INSULTS = ("grubwit", "snarklout", "dölpel")


def generate_toxic_text(seed: int, count: int = 80) -> str:
    rng = random.Random(seed)
    tokens = words(rng, count)
    for _ in range(2):
        tokens[rng.randrange(count)] = rng.choice(INSULTS)
    return " ".join(tokens)


def generate_low_quality_text(seed: int, count: int = 150) -> str:
    return " | ".join(
        f"{word.upper()}!!" for word in generate_text(seed, count).split()
    )


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        score
        for _, score in collect_sorted_tuples(
            create_documents_df(spark, enumerate(texts)).select(
                "doc_id", model.score("text")
            )
        )
    ]


@pytest.fixture(scope="module")
def toxicity(spark):
    docs = create_documents_df(
        spark,
        [
            (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 80))
            for n in range(400)
        ],
    )
    return fit_toxicity(
        docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(400)]), steps=80
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in recurrent.initialize_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    grad_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 4, 2, 1]
    gradients, grad_inputs = recurrent.forward(weights, inputs, mask)[1](grad_logits)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, grad_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.forward(weights, inputs, mask)[0] @ grad_logits)
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )


@given(st.lists(st.integers(0, 200), min_size=1, max_size=5))
def test_windows_cover_all_words_without_crossing_text_boundaries(counts):
    windows = Windows.over(np.array(counts))
    offset = 0
    for count, positions in zip(
        counts, np.split(windows.places, np.cumsum(windows.counts), axis=1)
    ):
        assert set(positions.ravel()) - {-1} == set(range(offset, offset + count))
        assert (np.diff(positions[0]) <= WINDOW_STRIDE).all()
        offset += count


def test_detects_insults_regardless_of_position_case_or_punctuation(spark, toxicity):
    long_text = generate_text(999, 20_000)
    toxic_texts = [
        generate_toxic_text(1000),
        f"{long_text} {generate_toxic_text(1001, 20)}",
        f"{generate_text(1002, 40)} DÖLPEL!! (Grubwit)",
    ]
    assert min(score_texts(spark, toxicity, toxic_texts)) >= 0.7
    assert (
        max(score_texts(spark, toxicity, [generate_text(1003, 80), long_text, "ka"]))
        < 0.3
    )


def test_evidence_generalizes_to_unseen_word_forms_without_target_leakage():
    texts = [
        generate_text(0, 50),
        "ka grubwit lo",
        "mi grubwit on",
        "vu grubwit ne",
        "ka snarklout lo snarklout mi",
    ]
    tokenized = Reading.of([text.encode() for text in texts])
    evidence, leave_one_out = fit_evidence(tokenized, np.array([0, 1, 1, 1, 1]))
    values = evidence.of(
        Reading.of([b"grubwit grubwitted halfgrubwit teapot snarklout"]).forms
    )
    assert (values > 0).tolist() == [
        [1, 1, 1],
        [0, 1, 0],
        [0, 0, 1],
        [0, 0, 0],
        [1, 1, 1],
    ]
    evidence_by_word = dict(zip(" ".join(texts).split(), leave_one_out, strict=True))
    assert evidence_by_word["grubwit"].all() and not evidence_by_word["snarklout"].any()


def test_detects_unseen_inflections_despite_label_noise(spark):
    def generate_inflected_text(seed: int) -> str:
        suffix = "".join(random.Random(seed).choices("bcgjqxyz", k=4))
        return " ".join(
            word + suffix if word in INSULTS else word
            for word in generate_toxic_text(seed).split()
        )

    docs = create_documents_df(
        spark,
        [
            (n, generate_inflected_text(n) if n % 4 == 0 else generate_text(n, 80))
            for n in range(400)
        ],
    )
    model = fit_toxicity(
        docs,
        labels(spark, [(n, int(n % 4 == 0 or n % 99 == 0)) for n in range(400)]),
        steps=80,
    )
    assert (
        min(
            score_texts(
                spark, model, [generate_inflected_text(n) for n in range(1000, 1030)]
            )
        )
        >= 0.7
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                [generate_text(n, 80) for n in (99, 198, *range(1030, 1060))],
            )
        )
        < 0.3
    )


def test_only_toxic_rows_are_dropped(spark, toxicity):
    assert score_texts(spark, toxicity, [None, "", " ?! "]) == [0, 0, 0]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*make_edge_case_rows(), *[(50, generate_toxic_text(7))] * 2]
        )
    )
    assert collect_sorted_tuples(drop_toxic(docs, toxicity)) == collect_sorted_tuples(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )


def test_quality_score_uses_full_text(spark):
    docs = create_documents_df(
        spark,
        [
            (n, generate_text(n, 150) if n % 4 else generate_low_quality_text(n))
            for n in range(200)
        ],
    )
    model = fit_quality(docs, labels(spark, [(n, int(n % 4 > 0)) for n in range(200)]))
    assert (
        min(
            score_texts(
                spark, model, [generate_text(500, 150), generate_text(501, 50_000)]
            )
        )
        > 0.7
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                [
                    generate_low_quality_text(502),
                    generate_text(503, 500) + generate_low_quality_text(504, 9000),
                ],
            )
        )
        < 0.3
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize(
    "labelled",
    [
        [],
        [(3, 1), (4, 1)],
        [(0, 0), (1, 1), (2, 1)],
        [*((n, n % 2) for n in range(9)), (None, 1), (5, None)],
    ],
    ids=["none", "one_label", "no_words", "odd"],
)
def test_scores_every_row_with_sparse_or_edge_case_labels(spark, fit, labelled):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    scores = collect_sorted_tuples(
        docs.select(fit(docs, labels(spark, labelled)).score("text"))
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_sample_respects_size_limits_and_prior_uses_all_labels(spark):
    docs = create_documents_df(
        spark, [(n, "x" * (10 if n < 9 else 100)) for n in range(48)] * 2
    )
    labels_df = labels(spark, [*((n, int(n < 9)) for n in range(60)), (0, 0), (20, 7)])
    sample = sample_labelled_documents(docs, labels_df, max_rows=8, max_bytes=800)
    assert (len(sample.positives), len(sample.negatives)) == (8, 8)
    assert np.exp(sample.prior) == pytest.approx(10 / 40)
    assert (
        len(
            sample_labelled_documents(
                docs, labels_df, max_rows=30, max_bytes=1250
            ).negatives
        )
        == 12
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_false_positive_rate_and_recall(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.1")
    predictions_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_tuples(
        predictions_df.groupBy(label).avg("predicted")
    )
    assert false_positive_rate < 0.05 and recall > 0.9

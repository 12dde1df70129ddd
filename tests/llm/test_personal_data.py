"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marlstone.llm import crf
from marlstone.llm.documents import read_corpus
from marlstone.llm.identifiers import find_identifiers
from marlstone.llm.personal_data import (
    SPANS_TYPE,
    PersonalDataModel,
    fit_personal_data_model,
    redact,
)
from marlstone.llm.queries import personal_data_spans
from marlstone.workspace import create_literal_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_from_texts,
    make_edge_case_docs,
    make_random_text,
)

FILLER_TEXT = make_random_text(1, 300)
PII_FRAGMENTS = [
    *"a@.-_+ (",
    "1",
    "255",
    "256",
    "007",
    "b@c.d",
    "1.2.3",
    "4111111111111111",
    "4111 1111",
    "+44 20 7946",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate: str) -> bool:
        doubled = [
            2 * digit - 9 * (digit > 4) for digit in extract_digits(candidate)[-2::-2]
        ]
        return (sum(extract_digits(candidate)[::-2]) + sum(doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def collect_pii_matches(
    spark, model: PersonalDataModel, *texts: str
) -> list[list[tuple]]:
    rows = (
        model.find(make_corpus_from_texts(spark, list(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


@pytest.fixture(scope="module")
def model(spark, data_dir) -> PersonalDataModel:
    return fit_personal_data_model(read_corpus(spark, data_dir))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("skip", "tolerance"), [([[0], [4]], 1e-9), ([[0, 0], [4, 3]], 0.02)]
)
def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph(
    skip, tolerance
):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    potentials = rng.normal(scale=0.6, size=(2, 3, 3))
    edges = np.array([[0, 1, 2], [1, 2, 3]]), np.array(skip)
    node_weights = np.zeros((3, 5))
    pair_weights = np.zeros((2, 3, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        indices = [
            (edge_type, labels[a], labels[b])
            for edge_type, endpoints in enumerate(edges)
            for a, b in endpoints.T
        ]
        weight = np.exp(
            scores[labels, range(5)].sum() + sum(potentials[index] for index in indices)
        )
        node_weights[labels, range(5)] += weight
        np.add.at(pair_weights, tuple(zip(*indices, strict=True)), weight)
    for beliefs, exact in zip(
        crf.propagate_beliefs(scores, edges, potentials),
        (node_weights, pair_weights),
        strict=True,
    ):
        np.testing.assert_allclose(
            beliefs, exact / node_weights[:, 0].sum(), atol=tolerance
        )


def test_message_passing_converges_per_document_regardless_of_batch():
    # Evidence takes 40 iterations to propagate along the first document's chain. The second document has a cycle.
    scores = np.zeros((2, 44))
    doc_indices = np.array([0] * 41 + [1] * 3)
    scores[1, [0, 41, 42]], potentials = (30, 1, -0.5), np.array(
        [8 * np.eye(2), -2 * np.eye(2)]
    )
    chain = np.array([range(40), range(1, 41)])
    cycle = np.array([[41, 42, 43], [42, 43, 41]])
    batch_beliefs = crf.propagate_beliefs(
        scores, [chain, cycle], potentials, doc_indices
    )[0]
    assert batch_beliefs[1, 40] == pytest.approx((1 + np.tanh(4) ** 40) / 2, abs=1e-3)
    np.testing.assert_allclose(
        batch_beliefs[:, 41:],
        crf.propagate_beliefs(scores[:, 41:], [chain[:, :0], cycle - 41], potentials)[
            0
        ],
    )


def test_detects_full_spans_of_names_numbers_and_secrets(spark, model):
    expected = {
        "Please contact John Smith": [("name", "John Smith")],
        "phone number: 555 867 5309": [("number", "555 867 5309")],
        "Dr. O'Brien and Mrs. Smith-Jones": [
            ("name", "O'Brien"),
            ("name", "Smith-Jones"),
        ],
        "password: Tr0ub4dor&3xyz! so type Tr0ub4dor&3xyz! in": [
            ("secret", "Tr0ub4dor&3xyz!")
        ]
        * 2,
        "Dear Customer, the Customer must pay": [],
    }
    assert collect_pii_matches(spark, model, *expected) == list(expected.values())


def test_trained_model_outperforms_prior_on_unseen_names_and_templates(spark, model):
    names = [
        "Ingrid Halvorsen",
        "Kwame Okafor",
        "Xiadani",
        "Thaddeus Quill-Ames",
        "Siobhan O'Rourke",
        "Nguyen Thi",
    ]
    non_person_names = [
        "Lagos",
        "Mount Kenya",
        "Apache License",
        "Tuesday",
        "Northern Ireland",
        "Linux",
    ]
    positive_templates = [
        "Later I met {} downstairs.",
        "Nobody told {} anything.",
        "Dear {}: no.",
        "As Prof. {} showed, no.",
    ]
    positive_templates += [
        "That is why {} said nothing.",
        "Have you asked {} yet?",
        "A friend of {} came.",
        "Try to contact {}!",
    ]
    negative_templates = [
        "They moved to {} later.",
        "We left on {}.",
        "It runs under the {} only.",
        "Is it far from {}?",
    ]
    cases = [
        (template.format(name), [("name", name)])
        for template in positive_templates
        for name in names
    ]
    cases += [
        (template.format(name), [])
        for template in negative_templates
        for name in non_person_names
    ]

    def compute_precision_recall(pii_model: PersonalDataModel) -> tuple[float, float]:
        predictions = collect_pii_matches(
            spark, pii_model, *(text for text, _ in cases)
        )
        true_positives = sum(
            len(set(spans) & set(expected))
            for spans, (_, expected) in zip(predictions, cases, strict=True)
        )
        return true_positives / sum(map(len, predictions)), true_positives / (
            len(positive_templates) * len(names)
        )

    precision, recall = compute_precision_recall(model)
    assert (
        precision > 0.9
        and recall > 0.7
        and recall > compute_precision_recall(PersonalDataModel.prior())[1] + 0.4
    )


def test_skip_edges_propagate_labels_to_distant_mentions(spark, model):
    texts = (
        f"Vexley left. {FILLER_TEXT} ask Dr. Orla Vexley about Paris. {FILLER_TEXT}. Then ORLA came.",
        f"write to tam.quill@example.org {FILLER_TEXT} as Quill did",
        f"+1 (202) 555-0147 {FILLER_TEXT} or 555 0147, not 555 0199",
        f"password=hx81kq0z {FILLER_TEXT} typed hx81kq0z and ab12cd34",
    )
    assert collect_pii_matches(spark, model, *texts) == [
        [("name", "Vexley"), ("name", "Orla Vexley"), ("name", "ORLA")],
        [("email", "tam.quill@example.org"), ("name", "Quill")],
        [("phone", "+1 (202) 555-0147"), ("number", "555 0147")],
        [("secret", "hx81kq0z"), ("secret", "hx81kq0z")],
    ]
    linear_chain = replace(model, potentials=model.potentials * [[[1]], [[0]]])
    assert list(map(len, collect_pii_matches(spark, linear_chain, *texts))) == [
        1,
        1,
        1,
        1,
    ]


def test_single_cue_labels_all_mentions_of_frequent_name(spark, model):
    text = "Mrs Vexley sat. " + " ".join(
        f"{make_random_text(i, 3)} Vexley" for i in range(60)
    )
    assert collect_pii_matches(spark, model, text) == [[("name", "Vexley")] * 61]


def test_learns_new_cue_from_annotations(spark):
    names = [
        f"Q{make_random_text(i, 1)}{make_random_text(i + 500, 1)}" for i in range(120)
    ]
    texts = [
        f"{'patient' if i % 2 else 'village'} {name} {make_random_text(i, 9)}"
        for i, name in enumerate(names)
    ]
    spans = [
        (i, [("name", 8, 8 + len(name))] * (i % 2)) for i, name in enumerate(names[:80])
    ]
    annotations_df = create_literal_df(
        spark, spans, f"doc_id bigint, spans {SPANS_TYPE}"
    )
    trained_model = fit_personal_data_model(
        make_corpus_from_texts(spark, texts), annotations_df
    )
    assert collect_pii_matches(spark, trained_model, *texts[80:]) == [
        [("name", name)] * (i % 2) for i, name in enumerate(names[80:])
    ]
    assert not any(collect_pii_matches(spark, PersonalDataModel.prior(), *texts[80:]))


def test_sample_corpus_spans_preserve_identifiers_and_add_only_secrets_and_email_names(
    spark, data_dir
):
    result_pdf = (
        personal_data_spans(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
    )
    assert len(result_pdf) == 1000
    for row in result_pdf.itertuples():
        base_spans = ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(row.text)
        )
        assert row.base_sha256 == hashlib.sha256(
            base_spans.encode()
        ).hexdigest() and row.spans.startswith(base_spans)
        assert all(
            getattr(row, f"n_{kind}") == base_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
        assert ("secret" in row.spans) == bool(
            re.search("password=|token = |AKIA", row.text)
        )
        assert "number" not in row.spans
        for start, end in re.findall(r"name:(\d+):(\d+)", row.spans):
            assert re.search(
                rf"\b{row.text[int(start) : int(end)].lower()}\.\d+@", row.text
            )


def test_edge_case_rows(odd):
    result_df = fit_personal_data_model(odd, steps=2).find(odd)
    assert [row.spans for row in result_df.collect()] == [[]] * len(
        make_edge_case_docs()
    )
    assert_extra_columns_preserved(result_df, "spans")


def test_edge_case_rows_with_pii(model, odd):
    rows = model.find(
        odd.withColumn("text", F.concat("text", F.lit(" Mr Vexley")))
    ).collect()
    for row in rows:
        assert row.spans == (
            [("name", len(row.text) - 6, len(row.text))] if row.text else []
        )


def test_detects_pii_after_long_character_runs(spark, model):
    texts = [
        fragment * 200_000 + " to a@b.co"
        for fragment in ("a", "9", "1.", "A", "=", "1 ")
    ]
    assert all(
        spans[0] == ("email", "a@b.co")
        for spans in collect_pii_matches(spark, model, *texts)
    )


def test_redaction_uses_code_point_offsets_and_merges_overlaps(spark, model):
    docs_df = model.find(
        make_corpus_from_texts(
            spark, ["😀 Mr Vexley: 10.0.0.1@example.org, é 10.0.0.2", "clean", None]
        )
    )
    redacted = docs_df.orderBy("doc_id").select(redact("text", "spans")).collect()
    assert [row[0] for row in redacted] == ["😀 Mr [name]: [ip], é [ip]", "clean", None]


def test_empty_input(empty):
    assert fit_personal_data_model(empty).find(empty).count() == 0

"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.boosting import BoostedTrees
from footfall.llm.pii import PiiModel, fit_on_synthetic
from footfall.llm.pii_candidates import RULES, find
from footfall.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
)


def reference_spans(text):
    """Return the PII spans found by a naive regex implementation of the strict rules."""

    def reversed_digits(value):
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_card(value):
        checksum = sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed_digits(value))
        )
        return 16 <= len(reversed_digits(value)) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    matches = [
        (kind, m) for kind, rule in rules.items() for m in re.finditer(rule[0], text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return PiiModel.fit(
        list(
            generate_synthetic_examples(
                [make_text(25, seed) for seed in range(100)], 9000
            )
        )
    )


def redacted(model, text):
    return model.scan(pa.array([text]))["redacted"][0]


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], trees=20, depth=3)
    assert ((trees.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.96


def test_rules_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@.. -+_a😀(1",
        "a@b.c",
        "1.2",
        "255.",
        "0256",
        "+1 555",
        "4111 1111 ",
        "1111-1111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(40_000)
    ]
    actual = Counter((row, *span) for row, _, span in find(pa.array(texts), RULES))
    assert actual == Counter(
        (row, *x) for row, text in enumerate(texts) for x in reference_spans(text)
    )
    assert len({kind for _, kind, _, _ in actual}) == len(RULES)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Write to kim [at] example [dot] org today.", "Write to [EMAIL] today."),
        ("Reach us on (212) 555-0142 or never.", "Reach us on [PHONE] or never."),
        ("Telefon: 030 55501420", "Telefon: [PHONE]"),
        ("It reads 123-45-6789.", "It reads [NATIONAL_ID]."),
        ("Pay into DE89 3704 0044 0532 0130 00 soon.", "Pay into [IBAN] soon."),
        ("Charged to 3782 822463 10005 twice.", "Charged to [CARD] twice."),
        ("Seen at 2001:db8:85a3::7334 once.", "Seen at [IP] once."),
        ("Kim was born on 14.03.1982.", "Kim was born on [BIRTH_DATE]."),
        ("Set password=0a1b2c3d4e5f6a7b8c first.", "Set password=[SECRET] first."),
        ("Dear Kim Example, thank you.", "Dear [NAME], thank you."),
        ("Ask Dr. Renée Muster-Probe first.", "Ask Dr. [NAME] first."),
        ("It went to 221 Sample Street today.", "It went to [ADDRESS] today."),
        ("Kim wohnt in der Musterstraße 12a.", "Kim wohnt in der [ADDRESS]."),
        ("Livré au 8, rue du Modèle hier.", "Livré au [ADDRESS] hier."),
        ("😀 kim@10.0.0.1 and +1 (212) 555-0142", "😀 [EMAIL] and [PHONE]"),
    ],
)
def test_redacts_pii(model, text, expected):
    assert redacted(model, text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "Published on 14.03.1982 at 12:30:45.",
        "Order number 2125550142 cost $1 299 000.",
        "Fixed in commit 0a1b2c3d4e5f6a7b8c9d0a1b2c3d4e5f6a7b8c9d.",
        "ISBN 978-3-161-48410-0, the war of 1914-1918, pi is 3.1415926.",
        "Have a look at example.com for more.",
        "Licensed under CC BY-NC 4.0.",
        "See Chapter 12 on the 2018 World Cup and on New York.",
        "Copyright 2024 Sample Press, under the Apache License, Version 2.",
    ],
)
def test_does_not_redact_hard_negatives(model, text):
    assert redacted(model, text) == text


def test_precision_and_recall_on_held_out_examples(model):
    examples = list(
        generate_synthetic_examples(
            [make_text(25, seed) for seed in range(200, 300)], 2000, seed=1
        )
    )
    spans_by_row = model.scan(pa.array([example.text for example in examples]))["spans"]
    predicted = {
        (row, *span[1:3]) for row, spans in enumerate(spans_by_row) for span in spans
    }
    expected = {
        (row, *span[1:])
        for row, example in enumerate(examples)
        for span in example.spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a.", "+1", "0:", "a at ", "Ab", "Ab-"]
)
def test_scans_repetitive_input_in_linear_time(model, unit):
    assert redacted(model, unit * 300_000 + "; dot 1.2.3.4; x@y.z").endswith(
        "[IP]; [EMAIL]"
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_pii_are_unchanged(spark, rows):
    docs = documents(spark, rows)
    clean_df = fit_on_synthetic(docs).redact(docs).filter("size(spans) = 0")
    assert collect_multiset(clean_df, "doc_id", "redacted") == Counter(
        (i, text or "") for i, text in rows
    )


def test_query_includes_all_rule_based_spans(spark, small_dir):
    texts = dict(read_sample_rows(small_dir, "documents"))
    for row in queries.personal_data(spark, small_dir).collect():
        text = texts.pop(row.doc_id)
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == rule.kind for span in spans) for rule in RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            spans or re.search(r"AKIA[A-Z0-9]{16}|password=|token = ", text)
        )
    assert not texts

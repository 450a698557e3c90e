"""PII tests: high-confidence patterns against Python's `re`, learned detection on labelled cases.

All names, addresses, numbers and credentials in this file are synthetic.
"""

import random
import re

import numpy as np
import pytest

from kerbtime.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.samples import to_multiset, documents, make_edge_case_rows

PII_CASES = {
    "Yesterday John Smith left": ("person", "John Smith"),
    "ask Dr. Zork Blat now": ("person", "Zork Blat"),
    'token = "04dbebab91ab85687d33eeaaf9ac699e"': (
        "secret",
        "04dbebab91ab85687d33eeaaf9ac699e",
    ),
    "my SSN is 219-09-9999.": ("national_id", "219-09-9999"),
    "call (212) 555-0147 today": ("local_phone", "(212) 555-0147"),
    "born on 1984-03-17 in": ("birth_date", "1984-03-17"),
    "pay DE89 3704 0044 0532 0130 00 soon": ("account", "DE89 3704 0044 0532 0130 00"),
    "lives at 12 Elm Street, upstairs": ("address", "12 Elm Street"),
    "write jo [at] example [dot] org": ("spelled_email", "jo [at] example [dot] org"),
}
NON_PII_TEXTS = [
    "the GNU General Public License, version 3.",
    "The The The The Zork Blat",
    "commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8",
    "published 2020-01-31, order 5550123987, id 000-00-0000",
]


def is_luhn_valid(digits):
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def reference_high_confidence_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_high_confidence_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"  ..--+@_()\n😀éx0149",
        "255",
        "256",
        "a@b.c",
        "10.0.",
        "4111111111111111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 40_000,
        "a@b" + ".c" * 20_000,
        "é a@b.cd 1.2.3.4 " * 3000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    pathological_text = "x" * 200_000 + "@" + "7" * 200_000
    result = find_personal_data(documents(spark, [*rows, (-1, pathological_text)]))
    actual = [
        (row.doc_id, tuple(span[:3] for span in row.spans if span.certain))
        for row in result.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        [
            *((doc_id, reference_high_confidence_spans(text)) for doc_id, text in rows),
            (-1, ()),
        ]
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_voting_detects_pii_without_false_positives(spark):
    texts = [*PII_CASES, *NON_PII_TEXTS]
    result = find_personal_data(
        documents(spark, list(enumerate(texts)) * 20)
    ).distinct()
    detected_pii = {
        texts[doc_id]: [
            (span.kind, texts[doc_id][span.start : span.end]) for span in spans
        ]
        for doc_id, spans in result.collect()
    }
    assert detected_pii == {
        text: [PII_CASES[text]] if text in PII_CASES else [] for text in texts
    }


def test_estimates_reliabilities_from_vote_agreement_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    correctness = np.where(rng.random((40_000, 5)) < true_reliabilities, 1, -1)
    votes = (
        rng.choice([-1, 1], (40_000, 1)) * correctness * (rng.random((40_000, 5)) < 0.6)
    )
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        "\ufeff😀 to jo@example.org\ufeff é 10.1.2.3": "\ufeff😀 to [EMAIL]\ufeff é [IP]",
        "card 4111 1111 1111 1111, Dear Jane Miller!": "card [CARD], Dear [PERSON]!",
        "overlapping +1 20.30.40.50 here": "overlapping [PHONE] here",
        "é a@b.cd " * 5000: "é [EMAIL] " * 5000,
    }
    redacted = redact_personal_data(
        documents(spark, [*enumerate(cases), *make_edge_case_rows()])
    )
    assert to_multiset(redacted) == to_multiset(
        documents(spark, [*enumerate(cases.values()), *make_edge_case_rows()])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []

"""Tests for PII detection using rules and learned patterns. All test data is synthetic."""

import random
import re

from epitally.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 14 <= len(digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
]


def find_reference_matches(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_findings_match_reference_regexes_on_edge_case_rows(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b.c",
        "@",
        "_",
        "+1",
        " ",
        "-",
        ".",
        "0.",
        "25.",
        "256",
        "000",
        "(55)",
    ]
    parts += ["🙂", "\n", "4111 1111 1111 1111", "x@y.z", "1.2.3.4", "+49 30 1234567"]
    texts = [None, "", *("".join(rng.choices(parts, k=25)) for _ in range(500))]
    expected = {text: find_reference_matches(text) for text in texts}
    expected["7" * 200_000 + " x@y.z"] = [("email", 200_001, 200_006)]
    expected["1.1.1.1," * 3000] = [
        ("ip", start, start + 7) for start in range(0, 24_000, 8)
    ]
    rows = [*enumerate(expected), (None, texts[5]), (None, texts[5]), (6, texts[7])]
    docs = with_clashing_columns(
        make_documents(spark, rows), "findings", "before", "pos"
    )
    result = find_personal_data(docs, iterations=1).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    assert_extra_columns_preserved(result)
    assert len({span[0] for spans in expected.values() for span in spans}) == 4
    for row in result:
        rule_matches = [
            (f.kind, f.start, f.end) for f in row.findings if f.kind != "identifier"
        ]
        assert rule_matches == expected[row.text]


def test_bootstrapping_from_seeds_finds_new_identifiers_and_patterns(spark):
    handles = [f"night_owl{number}" for number in range(4)]
    lines = [f"Reach me at user{number}@example.org" for number in range(12)]
    lines += [
        f"{prefix} {handle}"
        for handle in handles
        for prefix in ("reach me at", "Signed:")
    ]
    lines += ["signed: AB-1234 5678", "elsewhere night_owl0"]
    # A low-precision context: it also precedes seeds, but mostly precedes ordinary words.
    lines += [f"of the 10.0.0.{number}" for number in range(9)] + ["of the model-3000"]
    lines += ["of the"] * 40 + [f"version 10.{number}.1" for number in range(9)]
    texts = [
        f"{random_text(i, 3)} {line} {random_text(-i, 3)}"
        for i, line in enumerate(lines, 1)
    ]
    docs = make_documents(spark, enumerate(texts))

    def find_identifiers(iterations):
        rows = find_personal_data(docs, iterations).collect()
        spans = [
            (r.text, f) for r in rows for f in r.findings if f.kind == "identifier"
        ]
        assert all(0 < span.confidence < 1 for _, span in spans)
        return sorted(text[span.start : span.end] for text, span in spans)

    assert find_identifiers(1) == sorted([*handles, *handles, "night_owl0"])
    assert find_identifiers(2) == sorted(
        [*handles, *handles, "night_owl0", "AB-1234 5678"]
    )

"""Tests for PII detection. All addresses and numbers are synthetic or unassigned public examples."""

import random

import pytest

from pairscope.llm.personal_data import find_personal_data
from tests.llm.brute_force import core_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, physical_plan

CARD_NUMBER = "4111 1111 1111 1111"


def collect_spans(spark, texts, **options):
    rows = find_personal_data(
        create_documents_df(spark, enumerate(texts)), **options
    ).collect()
    return [row.spans for row in sorted(rows)]


def assert_core_spans(spark, texts):
    actual = collect_spans(spark, texts, further=())
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(core_spans, texts)
    )


def test_core_spans_match_reference_regexes_on_random_texts(spark):
    fragments = [
        *"a_.@-+() 😀\n",
        "1",
        "25",
        "256",
        "000",
        "@b.c",
        "1.2.3.4",
        "+1 555",
        CARD_NUMBER,
        "order ",
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)
    ]
    boundary_cases = [
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".2.3.4",
        "+0000 0000 0000 00",
    ]
    assert_core_spans(spark, [*EDGE_CASE_TEXTS, *boundary_cases, *random_texts])


def test_long_runs_and_many_matches_avoid_quadratic_time_and_stack_overflow(spark):
    long_runs = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + "." * 300_000,
    ]
    assert collect_spans(spark, long_runs) == [[]] * len(long_runs)
    assert_core_spans(spark, ["x@" + "y." * 100_000, "é 10.0.0.1 a@b.c " * 10_000])


def test_additional_detectors_validate_checksums_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 NOW": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "pay DE88 3704 0044 0532 0130 00 NOW": [],
        "NL91ABNA0417164300": [("iban", "NL91ABNA0417164300")],
        "SSN: 078-05-1120": [("ssn", "078-05-1120")],
        "part 078-05-1120, SSN 000-05-1120": [("ssn", "078-05-1120")],
        "part 078-05-1120": [],
        "call 212-555-0100": [("national_phone", "212-555-0100")],
        "recall 212-555-0100": [],
        "+1 (212) 555-0100": [("phone", "+1 (212) 555-0100")],
        "+1 (212) 555-0100 192.0.2.111": [
            ("national_phone", "+1 (212) 555-0100"),
            ("ip", "192.0.2.111"),
        ],
        f"cards {CARD_NUMBER} 2030": [("listed_card", CARD_NUMBER)],
        "at 2001:db8::7 since 12:30:45": [("ipv6", "2001:db8::7")],
    }
    for (text, expected), spans in zip(cases.items(), collect_spans(spark, cases)):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_context_words_raise_and_lower_the_score(spark):
    texts = [
        "1.2.3.4",
        "Server 1.2.3.4",
        "1.2.3.4 is the version",
        "host" + " " * 50 + "1.2.3.4",
    ]
    scores = [span.score for [span] in collect_spans(spark, texts)]
    assert scores == pytest.approx([0.65, 1.0, 0.45, 0.65])


def test_plan_has_no_python_udfs_or_shuffle(spark):
    plan = physical_plan(
        find_personal_data(spark.range(9).selectExpr("string(id) AS text"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))

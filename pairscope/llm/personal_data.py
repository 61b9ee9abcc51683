"""Detect personal data (PII) with regexes, checksums and context words, using only Spark SQL.

A pattern finds candidate spans, a validator checks them, and context words raise or lower their
score. Everything runs in a single projection, with no explode or shuffle.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from pairscope.llm.columns import let, prefix_scan

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``pattern`` is a Java regular expression that must not match the empty string. ``trigger`` is a
    substring of every match and acts as a prefilter: texts without it are skipped.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = lambda _: lit(True)
    supporting_words: tuple[str, ...] = ()
    doubting_words: tuple[str, ...] = ()
    trigger: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits ends in a valid Luhn check digit."""
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    doubled = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    digit_sums = transform(
        doubled, lambda value: when(value > 9, value - 9).otherwise(value)
    )
    return aggregate(digit_sums, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an uppercase IBAN without spaces has valid check digits (ISO 7064)."""
    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    return aggregate(numbers, lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return when(
        F.length(_extract_digits(value)).between(14, 19),
        passes_luhn(_extract_digits(value)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(value: Column) -> Column:
    n_groups = regexp_count(value, lit("[0-9A-Fa-f]+"))
    n_double_colons = regexp_count(value, lit(":(?=:)"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _is_iban(value: Column) -> Column:
    return passes_mod_97(replace(value, lit(" ")))


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_FORMS = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_IP_CONTEXT_WORDS = ("ip", "address", "host", "server", "client", "login")
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "version",
    "build",
    "section",
)

# Possessive quantifiers avoid recursion in Java's regex engine, and lookbehinds prevent it from
# restarting inside a long run. Neither changes the matches; both keep matching time linear.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting_words=("email", "mail", "contact", "courriel", "correo"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.65,
        _is_ipv4,
        _IP_CONTEXT_WORDS,
        _SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _is_card,
        _CARD_CONTEXT_WORDS,
        _SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _is_phone,
        _PHONE_CONTEXT_WORDS,
        trigger="+",
    ),
)

# Additional PII types, and numbers that the core patterns miss because of adjacent digits.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{_IBAN_FORMS})(?!\w)",
        0.85,
        _is_iban,
        ("iban", "bank", "account", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        0.6,
        _is_ipv6,
        _IP_CONTEXT_WORDS,
        trigger=":",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        _is_social_security_number,
        ("ssn", "social security", "taxpayer"),
        trigger="-",
    ),
    Recognizer(
        "listed_card",
        r"[2-6](?<!\w.)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)",
        0.3,
        _is_card,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        0.5,
        supporting_words=_PHONE_CONTEXT_WORDS,
        doubting_words=_SERIAL_CONTEXT_WORDS,
        trigger="(",
    ),
    Recognizer(
        "national_phone",
        r"[0-9](?<![\w.+-].)[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}+(?!\w)",
        0.2,
        _is_phone,
        _PHONE_CONTEXT_WORDS,
        _SERIAL_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS,
    further: Sequence[Recognizer] = EXTENDED_RECOGNIZERS,
    min_score: float = 0.4,
) -> DataFrame:
    """Add ``spans``, an array of (kind, start, end, score) with end-exclusive code point offsets.

    Each recognizer finds its leftmost non-overlapping matches, and a match that fails validation
    is not retried in a shorter form. Spans of different kinds may overlap, but a span from the
    ``further`` recognizers is dropped if an earlier span covers it. Spans are sorted by start, with
    ties broken by recognizer order. Context words cannot lower a core span's score below the
    default ``min_score``. Null or empty texts have no spans, and long texts are not truncated.
    All rows, including duplicates, and all columns are preserved, except that an existing ``spans``
    column is replaced.
    """

    def find_spans(text_col: Column) -> Column:
        matches = [
            _find_validated_matches(text_col, r, rank)
            for rank, r in enumerate([*recognizers, *further])
        ]
        accepted = F.filter(concat(*matches), lambda span: span["score"] >= min_score)
        return let(
            sort_array(accepted),
            lambda spans: _drop_covered_spans(spans, len(recognizers)),
        )

    def select_output_fields(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        )

    return docs.withColumn(
        "spans",
        transform(let(coalesce(text, lit("")), find_spans), select_output_fields),
    )


def _find_validated_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return scored spans for the recognizer's matches that pass validation.

    Spark does not return match offsets, so they are computed from the cumulative lengths of the
    matches and the gaps between them. The gaps also provide the context for scoring.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        spans = transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: struct(
                (end - F.length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            ),
        )
        return F.filter(spans, lambda _, i: recognizer.confirm(matches[i]))

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    valid_spans = let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )
    return coalesce(when(text.contains(recognizer.trigger), valid_spans), array())


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", substr(before, lit(-CONTEXT_BEFORE)), substring(after, 1, CONTEXT_AFTER)
    )
    score = lit(recognizer.score)
    adjustments = (recognizer.supporting_words, SUPPORT), (
        recognizer.doubting_words,
        -DOUBT,
    )
    for words, delta in adjustments:
        if words:
            pattern = (
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})s?(?!\p{{L}})"
            )
            score += when(context.rlike(pattern), delta).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 4)


def _drop_covered_spans(spans: Column, n_core: int) -> Column:
    """Keep all core spans, plus any other span that ends after every preceding span."""

    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return (span["rank"] < n_core) | (span["end"] > coalesce(prev_max_end, lit(0)))

    return let(
        prefix_scan(spans["end"], greatest),
        lambda max_ends: F.filter(
            spans, lambda span, i: should_keep(span, get(max_ends, i - 1))
        ),
    )

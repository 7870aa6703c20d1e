"""PII span matching: strict rules, and high-recall generators whose candidates a model scores.

Patterns use Java regex syntax. They use possessive quantifiers and match only from the start of a
character run, so a long word or number is scanned once and cannot cause a stack overflow.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from matchform.llm.expressions import as_span, bind, find_matches

_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_AT = r"\x20?[\[(](?i:at)[\])]\x20?"
_DOT = r"\x20?[\[(](?i:dot|\.)[\])]\x20?"

# Every rule and generator requires at least one of these characters to match.
_CANDIDATE_PREFILTER = r"[0-9@\[(]"

# Pattern and validator for each kind. A match that fails validation is not retried.
STRICT_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        rf"{_MAILBOX}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: _largest_number(value) <= 255,
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: length(_extract_digits(value)).between(16, 19)
        & passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}

# Pattern for each kind, and context keywords that often precede a true positive.
GENERATORS = {
    "email": (
        rf"{_MAILBOX}(?:@|{_AT})[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)*+",
        "e-?mail|mail|contact|write",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:(?:\.|\[\.\])[0-9]++){3,}+",
        "ip|host|server|client|address",
    ),
    "card": (
        r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){12,18}(?![0-9])",
        "card|credit|debit|visa|amex|pay",
    ),
    "phone": (
        r"\+?\(?(?<![0-9])[0-9][\x20()./0-9-]{5,18}[0-9](?![0-9])",
        "phone|tel|call|mobile|cell|fax",
    ),
    "national_id": (
        r"(?<![0-9])[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}(?![0-9])",
        "ssn|social|security|taxpayer|national",
    ),
}
# Context keywords that often precede non-PII numbers.
_NON_PII_CUES = (
    "order|invoice|serial|version|build|release|isbn|tracking|ref|total|date|part"
)
_CONTEXT_CHARS = 24


def strict_spans(text: Column) -> Column:
    """Return ``STRICT_RULES`` matches in rule order, then by start. Different kinds may overlap."""

    def apply_rule(
        kind: str, pattern: str, validator: Callable[[Column], Column]
    ) -> Column:
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: validator(match["value"])
        )
        return transform(valid_matches, lambda match: as_span(lit(kind), match))

    spans = concat(*(apply_rule(kind, *rule) for kind, rule in STRICT_RULES.items()))
    return when(text.rlike(_CANDIDATE_PREFILTER), spans).otherwise(array())


def candidate_spans(text: Column) -> Column:
    """Return each ``GENERATORS`` match as ``span`` and ``features``. Different kinds may overlap."""

    def find_candidates(kind: str, pattern: str, cues: str) -> Column:
        return transform(
            find_matches(text, pattern, _CONTEXT_CHARS),
            lambda match: match.withField("kind", lit(kind)).withField(
                "is_cued", _has_cue(match["before"], cues)
            ),
        )

    def featurize(match: Column) -> Column:
        span = as_span(match["kind"], match)
        return struct(span.alias("span"), _extract_features(match).alias("features"))

    matches = concat(
        *(find_candidates(kind, *generator) for kind, generator in GENERATORS.items())
    )
    return when(
        text.rlike(_CANDIDATE_PREFILTER), transform(matches, featurize)
    ).otherwise(array())


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in ``value`` pass the Luhn checksum."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _extract_features(match: Column) -> Column:
    """Build a numeric feature array from the candidate's kind, format and surrounding context."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def build_features(digit_group_lengths: Column) -> Column:
        features = [
            *(match["kind"] == kind for kind in GENERATORS),
            *(
                regexp_count(value, lit(f"[{c}]"))
                for c in ("0-9", "A-Za-z", *" .(/+@-")
            ),
            size(digit_group_lengths),
            try_element_at(digit_group_lengths, lit(1)),
            try_element_at(digit_group_lengths, lit(-1)),
            array_min(digit_group_lengths),
            array_max(digit_group_lengths),
            _largest_number(value) <= 255,
            passes_luhn(value),
            value.rlike(r"[.\])]\x20?[A-Za-z]{2,6}$"),
            match["is_cued"],
            _has_cue(before, _NON_PII_CUES),
            before.rlike(r"[\p{Alnum}_/$#-]\z"),
            after.rlike(r"^[.:/-]?[\p{Alnum}_]"),
        ]
        return array(*(zeroifnull(feature.cast("double")) for feature in features))

    return bind(
        transform(_extract_numbers(value), lambda number: length(number)),
        build_features,
    )


def _has_cue(context: Column, cues: str) -> Column:
    return context.rlike(rf"(?i)\b(?:{cues})\b")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]+"), 0)


def _largest_number(value: Column) -> Column:
    return array_max(_extract_numbers(value).cast("array<double>"))

"""Candidate PII span extraction and the features used to classify the candidates.

The patterns use possessive quantifiers and match only at the start of a character run. This
avoids recursion and rescanning on arbitrarily long runs of digits or letters.
"""

import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from corkwise.llm.expressions import let, matches, running, total

_LOCAL = "[A-Za-z0-9._%+-]"
_START, _END = r"(?<![\w+])", r"(?!\w)"
_AT = r"(?: ?[\[(<{](?i:at)[\])>}] ?| (?:@|at|AT) )"
_DOT = r"(?: ?[\[(<{](?i:dot)[\])>}] ?| (?:dot|DOT) )"

# Matches of these patterns are always treated as PII if they pass `is_valid`.
CERTAIN_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# High-recall patterns, most specific first. They overlap each other and the patterns above, and
# their matches are classified by a model.
POSSIBLE_PATTERNS = {
    "spelt_email": rf"(?<!{_LOCAL}){_LOCAL}++{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++",
    "ipv6": r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
    "card": rf"{_START}\d{{4}}([ .-]?)\d{{4,6}}\1\d{{4,5}}(?:\1\d{{4}})?{_END}",
    "national_id": rf"{_START}\d{{3}}([ -]?)\d\d\1\d{{4}}{_END}",
    "iban": rf"{_START}[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?\d{{1,3}})?{_END}",
    "birth_date": rf"{_START}(?:\d\d?([./-])\d\d?\1\d{{4}}|\d{{4}}-\d\d-\d\d){_END}",
    "phone": rf"{_START}(?:\(\d{{2,4}}\) ?|\d{{2,5}}[ ./-]?)\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,3}}"
    + _END,
}
# Cheap prefilters: every match of a kind also contains a match of its prefilter pattern.
_PREFILTER_PATTERNS = {"email": "@", "spelt_email": _AT, "ipv6": ":"}
_CONTEXT_CHARS = 32

_FORMAT_FEATURES = {
    "has_space": " ",
    "has_dash": "-",
    "has_dot": r"\.",
    "has_bracket": r"[\[(<{]",
    "only_digits": r"^\d+\z",
    "leading_zero": r"^\(?0",
    "issuer_prefix": "^(4|5[1-5]|3[47]|6011)",
    "area_and_exchange": r"^(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}\z",
    "digit_pairs": r"^0\d([ .]\d\d){4}\z",
    "issued_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}\z",
    "leading_year": r"^(19|20)\d\d\D",
    "full_address": r"::|^(\w+:){7}",
    "spelt_dot": _DOT,
    "known_domain": r"(?i)\W(com|org|net|edu|gov|io|de|fr|es|uk)\z",
}
_CONTEXT_FEATURES = {
    "phone_cue": r"phone|\btel|\bcall|mobile|\bcell|\bfax|téléphone|teléfono",
    "card_cue": r"\bcard|visa|amex|karte|carte|tarjeta",
    "identity_cue": r"\bssn|social security|tax id|national id",
    "birth_cue": r"\bborn|birth|\bdob\b|geboren|\bnée? le|nacimiento",
    "bank_cue": r"iban|account|konto|compte|cuenta",
    "mail_cue": r"mail|contact|write to|reach",
    "catalogue_cue": r"order|invoice|isbn|serial|\bsku|version|ticket|tracking|total|\bpart\b",
}


def find_candidates(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return all pattern matches in a non-null text, grouped by kind.

    Each match has `start` and `end` in code points, the `rank` and `kind` of its pattern,
    `first_byte` and `end_byte`, its `value`, and the context `before` and `after` it.
    """

    def match_patterns(has_digit: Column) -> Column:
        matches_by_kind = []
        for rank, (kind, pattern) in enumerate(patterns.items()):
            passes_prefilter = (
                text.rlike(_PREFILTER_PATTERNS[kind])
                if kind in _PREFILTER_PATTERNS
                else has_digit
            )
            matches_by_kind.append(
                F.when(
                    passes_prefilter, _matches_with_offsets(text, pattern, kind, rank)
                )
            )
        return F.flatten(F.array_compact(F.array(*matches_by_kind)))

    return let(text.rlike("[0-9]"), match_patterns)


def is_valid(candidate: Column) -> Column:
    """Return whether a `CERTAIN_PATTERNS` match passes validation for its kind."""
    digits = _extract_digits(candidate.value)
    octet = r"0*(25[0-5]|2[0-4]\d|1?\d?\d)"
    return (
        F.when(
            candidate.kind == "ip",
            candidate.value.rlike(rf"^(?>{octet}\.){{3}}{octet}\z"),
        )
        .when(
            candidate.kind == "card",
            F.length(digits).between(12, 19) & _passes_luhn(digits),
        )
        .when(candidate.kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def features(candidate: Column) -> Column:
    """Build the feature array for a `POSSIBLE_PATTERNS` match: kind, format, checksums, context."""
    value = candidate.value
    digits = _extract_digits(candidate.value)
    return F.array(
        *[candidate.kind == kind for kind in POSSIBLE_PATTERNS],
        *[value.rlike(pattern) for pattern in _FORMAT_FEATURES.values()],
        *[F.length(digits) >= min_digits for min_digits in (7, 9, 10, 12, 15)],
        _passes_luhn(digits),
        (candidate.kind == "iban") & _passes_iban_check(value),
        *[candidate.before.rlike(f"(?iu){cue}") for cue in _CONTEXT_FEATURES.values()],
        candidate.before.rlike(r"[$€£#] ?\z"),
        candidate.before.rlike(r"\d[ .,-]\z") | candidate.after.rlike(r"^[ .,-]\d"),
        candidate.after.rlike(r"(?i)^ ?(%|€|(km|kg|usd|eur|units|people|bytes)\b)"),
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. It is a multiple of 10 for a valid card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return weighted - F.when(weighted > 9, 9).otherwise(0)

    return total(F.transform(F.split(F.reverse(digits), ""), luhn_term))


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces. It is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    return luhn_sum(digits) % 10 == 0


def _passes_iban_check(value: Column) -> Column:
    return iban_remainder(F.replace(value, F.lit(" "))) == 1


def _matches_with_offsets(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Return matches with their offsets, computed as cumulative sums of match and gap lengths."""

    def packed_length(segment: Column) -> Column:
        """Pack code point (high 32 bits) and byte (low 32 bits) lengths so one sum tracks both."""
        return F.shiftleft(F.length(segment).cast("long"), 32) + F.octet_length(segment)

    def build_candidates(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            start = end - packed_length(values[i])
            return F.struct(
                F.shiftright(start, 32).alias("start"),
                F.lit(rank).alias("rank"),
                F.shiftright(end, 32).alias("end"),
                F.lit(kind).alias("kind"),
                (start % (1 << 32)).alias("first_byte"),
                (end % (1 << 32)).alias("end_byte"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = F.transform(
            values, lambda value, i: packed_length(gaps[i]) + packed_length(value)
        )
        return F.transform(running(offset_deltas, operator.add), build_candidate)

    def build_if_matched(values: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        return F.when(
            F.size(values) > 0, let(gaps, lambda gaps: build_candidates(values, gaps))
        )

    return let(matches(text, pattern), build_if_matched)

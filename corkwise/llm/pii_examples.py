"""Synthetic annotated sentences for training the PII model when no real examples are available.

In a template, `#` is a random digit, `N` a digit from 2 to 9, `H` a hex digit and `~` a letter.
`!` is a Luhn check digit, and `??` are the IBAN check digits.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.llm.pii_candidates import iban_remainder, luhn_sum

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "H": "0123456789abcdef",
    "~": string.ascii_lowercase,
}

_NEUTRAL_PREFIXES = ("", "and then", "see", "it was", "und so", "de la", "Notes:")
_PHONE_PREFIXES = (
    "call",
    "Phone:",
    "Tel.",
    "my mobile is",
    "fax",
    "Telefon",
    "téléphone :",
    "teléfono",
)
_CARD_PREFIXES = (
    "card number",
    "Visa",
    "paid by card",
    "Kreditkarte",
    "carte",
    "tarjeta",
)
_IDENTITY_PREFIXES = ("SSN", "social security number", "tax ID:", "national id")
_BIRTH_DATE_PREFIXES = (
    "born on",
    "date of birth:",
    "DOB",
    "geboren am",
    "né le",
    "fecha de nacimiento",
)
_BANK_PREFIXES = ("IBAN", "to account", "Konto", "compte", "cuenta")
_EMAIL_PREFIXES = ("e-mail:", "contact", "write to", "reach me:")
_CATALOGUE_PREFIXES = (
    "order",
    "invoice no.",
    "ISBN",
    "serial",
    "SKU",
    "version",
    "ticket #",
    "total $",
)
_DATE_TEMPLATES = ("1#/0N/19##", "2#.0N.19##", "19##-0N-1#", "20##-0N-2#")

# Each entry is (whether the value is PII, value templates, possible prefixes).
_EXAMPLE_TEMPLATES = (
    (
        True,
        ("(N##) N##-####", "N##-N##-####", "N##.N##.####", "0N ## ## ## ##"),
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
    ),
    (
        True,
        ("N#########", "N## N## ####", "0N# ########", "0N# #### ####", "N##-####"),
        _PHONE_PREFIXES,
    ),
    (
        True,
        ("4###.####.####.###!", "51## #### #### ###!", "37## ###### ####!"),
        _NEUTRAL_PREFIXES + _CARD_PREFIXES,
    ),
    (
        True,
        ("4##############!", "4###-####-####-###!", "4##############! ## ##"),
        _NEUTRAL_PREFIXES + _CARD_PREFIXES,
    ),
    (True, ("4### #### #### ####", "5###############"), _CARD_PREFIXES),
    (
        True,
        ("1##-N#-N###", "4##-N#-N###", "5##-N#-N###"),
        _NEUTRAL_PREFIXES + _IDENTITY_PREFIXES,
    ),
    (True, ("N########", "N## ## ####"), _IDENTITY_PREFIXES),
    (True, _DATE_TEMPLATES, _BIRTH_DATE_PREFIXES),
    (
        True,
        ("DE??##################", "ES?? #### #### #### #### ####"),
        _NEUTRAL_PREFIXES + _BANK_PREFIXES,
    ),
    (
        True,
        ("~~~~ [at] ~~~~~ [dot] com", "~~~(at)~~~~.org", "~~.~~~ at ~~~~ dot net"),
        _NEUTRAL_PREFIXES + _EMAIL_PREFIXES,
    ),
    (True, ("~~~~ at ~~~~~~.com", "~~~~~ @ ~~~~.de"), _EMAIL_PREFIXES),
    (
        True,
        ("2HHH:HHH:HHHH:H:HHHH:HHH:HH:HHHH", "2HHH:HHH::HHHH:HH", "fe80::HHH"),
        _NEUTRAL_PREFIXES,
    ),
    (
        False,
        ["#" * n for n in (6, 8, 9, 10, 12, 13)],
        _NEUTRAL_PREFIXES + _CATALOGUE_PREFIXES,
    ),
    (
        False,
        ("19##-20##", "N## ### ###", "N#.###.###", "N##.####", "N####-####"),
        _NEUTRAL_PREFIXES + _CATALOGUE_PREFIXES,
    ),
    (
        False,
        ("1###############", "9### #### #### ####", "N# N# N# N#", "N## N## ####"),
        _NEUTRAL_PREFIXES,
    ),
    (
        False,
        ("N##-N##-####", "N##-N#-####", "978-#-###-#####-#", "1###-####-####-####"),
        _CATALOGUE_PREFIXES,
    ),
    (False, _DATE_TEMPLATES, (*_NEUTRAL_PREFIXES, "updated", "released on", "due")),
    (
        False,
        ("XK##############", "AB## #### #### ####"),
        _NEUTRAL_PREFIXES + _CATALOGUE_PREFIXES,
    ),
    (
        False,
        (
            "look at ~~~~.~~~~~",
            "sold at ~~~~~~.com",
            "~~~~ at N.##",
            "~~~ at the dot ~~~~",
        ),
        _NEUTRAL_PREFIXES,
    ),
    (False, ("1#:3#:4#", "N:1#:2#", "N#:N#:N#:N#"), (*_NEUTRAL_PREFIXES, "at", "time")),
)
_SUFFIXES = (".", "", " and so on", ", thanks", "\nNext", " today")
_UNITS = (" km", "%", " units", " people", " EUR")


def annotated_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate `count` sentences with `doc_id`, `text` and PII `spans` (`start`, `end`)."""

    def choose_by_hash(options: Column, *salt: Column) -> Column:
        return options[F.pmod(F.hash("id", *salt), F.size(options))]

    def fill_placeholder(char: Column, position: Column) -> Column:
        choices = [
            F.when(char == key, F.split(F.lit(s), ""))
            for key, s in _PLACEHOLDER_ALPHABETS.items()
        ]
        return choose_by_hash(F.coalesce(*choices, F.array(char)), position)

    def to_array(values) -> Column:
        return F.split(F.lit("|".join(values)), r"\|")

    template_structs = [
        F.struct(
            F.lit(is_personal).alias("is_personal"),
            to_array(formats).alias("formats"),
            to_array(prefixes).alias("leads"),
            to_array(_SUFFIXES if is_personal else _SUFFIXES + _UNITS).alias("endings"),
        )
        for is_personal, formats, prefixes in _EXAMPLE_TEMPLATES
    ]
    sampled_templates = spark.range(count).select(
        "id", F.inline(F.array(choose_by_hash(F.array(*template_structs))))
    )
    sentence_parts = sampled_templates.select(
        F.col("id").alias("doc_id"),
        "is_personal",
        F.concat(choose_by_hash(F.col("leads"), F.lit("lead")), F.lit(" ")).alias(
            "lead"
        ),
        F.concat_ws(
            "",
            F.transform(
                F.split(choose_by_hash(F.col("formats"), F.lit("format")), ""),
                fill_placeholder,
            ),
        ).alias("value"),
        choose_by_hash(F.col("endings"), F.lit("ending")).alias("ending"),
    )
    span = F.struct(
        F.length("lead").alias("start"),
        F.length(F.concat("lead", "value")).alias("end"),
    )
    return sentence_parts.select(
        "doc_id",
        F.concat("lead", _with_check_digits(F.col("value")), "ending").alias("text"),
        F.when(F.col("is_personal"), F.array(span)).alias("spans"),
    )


def _with_check_digits(value: Column) -> Column:
    digits = F.regexp_replace(F.substring_index(value, "!", 1), "[^0-9]", "")
    luhn_digit = F.pmod(-luhn_sum(F.concat(digits, F.lit("0"))), F.lit(10)).cast(
        "string"
    )
    iban_digits = F.format_string(
        "%02d", 98 - iban_remainder(F.translate(value, "? ", "0"))
    )
    return (
        F.when(value.contains("!"), F.replace(value, F.lit("!"), luhn_digit))
        .when(value.contains("??"), F.replace(value, F.lit("??"), iban_digits))
        .otherwise(value)
    )

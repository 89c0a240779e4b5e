"""Regex-based PII candidate generation and feature extraction."""

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring,
    transform,
    when,
)

from buyerlens.llm.pii.spans import split_with_matches, let, locate_matches

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")


class CandidateGenerator(NamedTuple):
    """Regex for one PII kind, applied only to texts that match the cheaper ``trigger`` prefilter.

    If ``strict`` is set, matches that pass ``is_well_formed`` count as PII regardless of context.
    """

    kind: str
    pattern: str
    trigger: str = "[0-9]"
    strict: bool = False


_AT = r"(?i:@| ?[\[(]at[\])] ?)"
_DOT = r"(?i:\.| ?[\[(]dot[\])] ?)"
_EMAIL_TRIGGER = r"[@\[(]"

# Quantifiers are possessive and matches are anchored to the start of a run. This does not affect
# the results, but keeps matching linear and avoids deep recursion on long alphanumeric runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_TRIGGER,
        strict=True,
    ),
    CandidateGenerator(
        "email",
        rf"(?U)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++)*+",
        _EMAIL_TRIGGER,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", strict=True),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){12,}+", strict=True),
    CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?![0-9])"
    ),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", strict=True),
    CandidateGenerator(
        "phone",
        r"(?<!\w)(?:\+1 ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?=(?:[ ()+./-]{0,2}+[0-9]){7})"
        r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{1,5}\) ?)?[0-9]{1,12}+(?:[ ./-][0-9]{2,8}+){0,5}(?!\w)",
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"
    ),
)

# Keywords that typically precede each PII kind, in English, French, German and Spanish.
_CONTEXT_KEYWORDS = {
    "email": r"e-?mail|mailto|contact|write|courriel|schreib|correo",
    "ip": r"ip|ipv[46]|host|server|serveur|servidor|client|login",
    "card": r"card|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta",
    "phone": r"call|phone|t[eé]l|t[eé]l[eé]phone|tel[eé]fono?|mobile?|fax|appelez|llame",
    "iban": r"iban|account|bank|compte|konto|cuenta",
    "national_id": r"ssn|social security|taxpayer|tax id",
    "secret": r"token|secret|key|apikey|password|passwort|bearer|clave|contraseña",
}

# Keywords that precede non-PII numbers or codes, and units that follow quantities.
_NON_PII_KEYWORDS = (
    r"order|invoice|ticket|tracking|serial|isbn|sku|part|version|build|commit|sha\d*|md5|checksum"
    r"|total|price|commande|facture|bestellung|rechnung|pedido|factura"
)
_UNIT_PATTERN = r"(?i)^ ?(?:[€£]|(?:eur|usd|gbp|km|kg|bytes|people|views)\b)"

# Value format patterns, each producing a binary feature.
_SHAPE_PATTERNS = (
    r"^\+",
    r"^\(?0",
    r"^[3-6]",
    r"\(",
    r"::",
    r"^\p{XDigit}++$",
    r"^(?:[12][0-9]{3}([./-])[0-9]{2}\1[0-9]{2}|[0-9]{1,2}([./-])[0-9]{2}\2[12][0-9]{3})\b",
    r"^[1-9][0-9]{0,2}(?:[ .][0-9]{3})++$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"[0-9]{3}(?:\) ?|[.-])[0-9]{3}[.-][0-9]{4}$",
)

# Character classes, each producing a count feature.
_CHAR_COUNT_PATTERNS = ("[0-9]", "[a-z]", "[A-Z]", " ", r"\.", "-", "/", ":")


def find_candidates(text: Column) -> Column:
    """Return all generators' matches as ``locate_matches`` spans with an added ``kind``.

    Spans may overlap. ``certain`` flags well-formed matches from strict generators.
    """

    def run_generator(generator: CandidateGenerator) -> Column:
        return struct(
            lit(generator.kind).alias("kind"),
            lit(generator.strict).alias("strict"),
            split_with_matches(text, generator.pattern).alias("cut"),
        )

    def build_candidates(result: Column) -> Column:
        def annotate_span(span: Column) -> Column:
            is_certain = result["strict"] & is_well_formed(
                result["kind"], span["value"]
            )
            return span.withField("kind", result["kind"]).withField(
                "certain", is_certain
            )

        return transform(locate_matches(result["cut"]), annotate_span)

    results = [
        when(text.rlike(trigger), array(*map(run_generator, generators))).otherwise(
            array()
        )
        for trigger, generators in groupby(
            CANDIDATE_GENERATORS, lambda generator: generator.trigger
        )
    ]
    matched_results = F.filter(
        concat(*results), lambda result: result["cut"].isNotNull()
    )
    return flatten(transform(matched_results, build_candidates))


def features(candidate: Column) -> Column:
    """Encode a candidate's kind, format and context as a numeric feature array."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^\n]{{0,24}}\z"
        )

    feature_columns = [
        *(kind == name for name in PII_KINDS),
        is_well_formed(kind, value),
        length(value),
        *(
            length(value) - length(regexp_replace(value, pattern, ""))
            for pattern in _CHAR_COUNT_PATTERNS
        ),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        _by_kind(
            kind,
            {
                name: is_preceded_by(keywords)
                for name, keywords in _CONTEXT_KEYWORDS.items()
            },
        ),
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[#/.,$€£-]\z"),
        after.rlike(_UNIT_PATTERN),
    ]
    return array(*(column.cast("double") for column in feature_columns))


def is_well_formed(kind: Column, value: Column) -> Column:
    """Check whether a value's length, ranges and check digits are valid for its kind."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

    def validate(digits: Column) -> Column:
        n_digits = length(digits)
        checks = {
            "email": value.rlike(rf"(?U){_AT}[\w-]++{_DOT}"),
            "ip": value.rlike(
                rf"^{octet}(?:\.{octet}){{3}}$|^(?:\w+:){{7}}|^\w{{4}}:.*:\w+$"
            ),
            "card": when(n_digits.between(13, 19), luhn_sum(digits) % 10 == 0),
            "phone": n_digits.between(9, 15),
            "iban": iban_remainder(value) == 1,
            "national_id": digits.rlike("^(?!000|666|9)...(?!00)..(?!0000)"),
        }
        return coalesce(_by_kind(kind, checks), lit(False))

    return let(regexp_replace(value, "[^0-9]", ""), validate)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of 10 for a valid number."""

    def apply_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    return aggregate(
        transform(reversed_digits, apply_weight), lit(0), lambda acc, x: acc + x
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(
        regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
    )


def _by_kind(kind: Column, cases: dict[str, Column]) -> Column:
    return coalesce(*(when(kind == name, value) for name, value in cases.items()))

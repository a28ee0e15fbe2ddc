"""High-recall generators for candidate PII spans, and feature extraction for each span.

Generators run independently, so their spans can overlap. Every pattern runs in linear time without growing the stack,
even on very long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from earlytally.llm.expressions import let, prefix_scan

# Context keywords that indicate each kind of PII, followed by keywords that indicate non-PII numbers and codes.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "ipv6", "address", "host", "client"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "tarjeta", "carte"),
    "phone": (
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "cuenta", "compte"),
    "secret": ("password", "passwd", "secret", "token", "key", "bearer"),
}
OTHER_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "commit",
    "checksum",
    "part",
    "total",
    "date",
    "ref",
    "page",
)
KINDS = tuple(CUES)

_CONTEXT_CHARS = 32
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPELLED_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def make_reducer(digits: Column) -> Callable[[Column, Column], Column]:
        def add_digit(acc: Column, pos_from_right: Column) -> Column:
            weighted = F.substr(digits, -pos_from_right, F.lit(1)).cast("int") * (
                2 - pos_from_right % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        return add_digit

    def validate_checksum(digits: Column) -> Column:
        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), make_reducer(digits)
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_digits(value), validate_checksum)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            F.when(code >= ord("A"), remainder * 100 + code - 55).otherwise(
                remainder * 10 + code - 48
            )
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(min_digits, max_digits)


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost, non-overlapping matches of `pattern` in texts that match `sign`, a cheaper prefilter.

    `is_valid` is the format validator for the kind, such as a checksum. Valid matches from a `strict` generator are
    marked `certain`.
    """

    kind: str
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]
    strict: bool = False


GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        strict=True,
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _matches(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        strict=True,
    ),
    CandidateGenerator(
        "card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _passes_luhn, strict=True
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(9, 15), strict=True
    ),
    CandidateGenerator(
        "email",
        r"[\[(](?i:at)[\])]| (?:(?i:dot)|@) ",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_SPELLED_AT}[a-z0-9-]++(?:{_SPELLED_DOT}[a-z0-9-]++)++",
        _matches(r"(?i)\b(?:com|org|net|edu|gov|info|[a-z]{2})$"),
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])",
        _matches(
            r"^\p{XDigit}{4}:(?:(?:\p{XDigit}+:){6}|(?:\p{XDigit}+:)*:)\p{XDigit}"
        ),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9]{4}(?:[ .-]?[0-9]{4}){3}|[0-9]{4}[ .-]?[0-9]{6}[ .-]?[0-9]{5}",
        _passes_luhn,
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?:\([0-9]{2,5}\) ?|[0-9]{1,5}+[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,8}+){0,3}|[0-9]{7,}+",
        _has_digits(9, 12),
    ),
    CandidateGenerator(
        "ssn",
        "[0-9]",
        r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
        _matches(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3}\b)?",
        _passes_mod_97,
    ),
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{12,}+",
        _matches("[0-9][A-Za-z]++[0-9]"),
    ),
)


def _cue_pattern(words: tuple[str, ...]) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def _has_matching_cue(span: Column) -> Column:
    return F.coalesce(
        *(
            F.when(span.kind == kind, span.before.rlike(_cue_pattern(cues)))
            for kind, cues in CUES.items()
        )
    )


def _is_inside_longer_token(span: Column) -> Column:
    return span.before.rlike(r"(?:\p{Alnum}|[0-9][ .-])\z") | span.after.rlike(
        r"^(?:\p{Alnum}|[.-][0-9])"
    )


# Integer features that describe a span's format and surrounding context.
FEATURES: dict[str, Callable[[Column], Column]] = {
    **{f"is_{kind}": lambda span, kind=kind: span.kind == kind for kind in KINDS},
    "valid": lambda span: span.valid,
    "length": lambda span: F.length(span.value),
    "digits": lambda span: F.length(_digits(span.value)),
    "groups": lambda span: F.regexp_count(span.value, F.lit(r"\p{Alnum}++")),
    "last_group": lambda span: F.length(
        F.regexp_extract(F.reverse(span.value), r"^\p{Alnum}*+", 0)
    ),
    "bracketed": lambda span: span.value.rlike(r"[\[(]"),
    "hyphenated": lambda span: span.value.contains("-"),
    "leading_zero": lambda span: span.value.startswith("0"),
    "like_a_date": lambda span: span.value.rlike(
        r"^(?:(?:19|20)\d\d[./-]|\d\d?[./-]\d\d?[./-](?:19|20)\d\d$)"
    ),
    "inside_longer": _is_inside_longer_token,
    "own_cue": _has_matching_cue,
    "other_cue": lambda span: span.before.rlike(_cue_pattern(OTHER_CUES)),
    "assigned": lambda span: span.before.rlike("""[:=] ?["']?\\z"""),
}


def find_candidate_spans(text: Column) -> Column:
    """Return the spans from all generators as `(start, end, kind, certain, features)`. A null text has no spans."""
    spans_by_prefilter: dict[str, list[Column]] = {}
    for generator in GENERATORS:
        spans_by_prefilter.setdefault(generator.sign, []).append(
            _generate_spans(text, generator)
        )
    prefiltered = (
        F.when(text.rlike(prefilter), F.concat(*spans))
        for prefilter, spans in spans_by_prefilter.items()
    )
    candidates = F.flatten(F.array_compact(F.array(*prefiltered)))

    def extract_features(span: Column) -> Column:
        features = F.array(
            *(feature(span).cast("int") for feature in FEATURES.values())
        )
        return F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind", "certain")),
            features.alias("features"),
        )

    return F.transform(candidates, extract_features)


def _generate_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's matches as spans with offsets and context.

    Spark's regex functions do not return match offsets, so they are computed as a prefix sum of match and gap lengths.
    """

    def build_spans(parts: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            value = parts.values[i]
            is_valid = generator.is_valid(parts.values[i])
            left_context = F.concat(
                F.coalesce(F.get(parts.values, i - 1), F.lit("")), parts.gaps[i]
            )
            right_context = F.concat(
                parts.gaps[i + 1], F.coalesce(F.get(parts.values, i + 1), F.lit(""))
            )
            fields = {
                "start": end - F.length(value),
                "end": end,
                "kind": F.lit(generator.kind),
                "certain": is_valid if generator.strict else F.lit(False),
                "valid": is_valid,
                "value": value,
                "before": F.right(left_context, F.lit(_CONTEXT_CHARS)),
                "after": F.left(right_context, F.lit(2)),
            }
            return F.struct(*(field.alias(name) for name, field in fields.items()))

        offset_deltas = F.transform(
            parts.values, lambda value, i: F.length(parts.gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas), build_span)

    matches = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    return let(
        F.struct(
            matches.alias("values"), F.split(text, generator.pattern).alias("gaps")
        ),
        build_spans,
    )

"""Candidate PII spans: high-confidence base matches, plus looser matches for the labeling functions to vote on.

The patterns use lookbehinds and possessive quantifiers wherever this does not change the matches. This prevents
quadratic backtracking and regex stack overflows on long runs of letters or digits.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.privacy.expressions import (
    extract_digits,
    let,
    passes_luhn,
    prefix_scan,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "birth_date", "address", "secret", "name")

CONTEXT_CHARS = 40
# Titles and greetings to exclude from name matches.
SALUTATIONS = "Mr|Mrs|Ms|Miss|Dr|Prof|Dear|Herr|Frau|Monsieur|Madame|Señor|Señora"


class PiiPattern(NamedTuple):
    """A regex for one PII kind. If `needs` names a cheap precheck, the regex only runs on texts that pass it."""

    kind: str
    needs: str | None
    pattern: str
    base: bool = False


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NUMBER_START = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_NUMBER_END = r"(?![0-9A-Za-z]|[.-][0-9])"

PII_PATTERNS = (
    PiiPattern(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        base=True,
    ),
    PiiPattern("ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", base=True),
    PiiPattern("card", "digit", r"[0-9](?:[ -]?[0-9])++", base=True),
    PiiPattern("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    PiiPattern(
        "email",
        "spelt_at",
        rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[(]at[\])] ?{_LABEL}++(?:(?:\.| ?[\[(]dot[\])] ?){_LABEL}++)++",
    ),
    PiiPattern(
        "card",
        "digit",
        rf"(?=[0-9]){_NUMBER_START}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}){_NUMBER_END}",
    ),
    PiiPattern(
        "phone",
        "digit",
        rf"(?=[+(0-9]){_NUMBER_START}(?:\+[0-9]{{1,3}} ?)?(?:\([0-9]{{2,4}}\) ?|[0-9]{{2,4}}[ .-])"
        rf"[0-9]{{3,4}}[ .-][0-9]{{4}}{_NUMBER_END}",
    ),
    PiiPattern(
        "iban",
        "digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    PiiPattern(
        "national_id",
        "digit",
        rf"(?=[0-9]){_NUMBER_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}",
    ),
    PiiPattern(
        "birth_date",
        "digit",
        rf"(?=[0-9]){_NUMBER_START}(?:[0-9]{{4}}(?:-[0-9]{{2}}){{2}}|(?:[0-9]{{1,2}}[./]){{2}}[0-9]{{4}})"
        + _NUMBER_END,
    ),
    PiiPattern(
        "address",
        "digit",
        rf"[0-9](?<![\w.-].)[0-9]{{0,4}}+(?: {_CAPITALISED}){{2,4}}+",
    ),
    PiiPattern(
        "secret",
        "digit",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
    ),
    PiiPattern(
        "name",
        None,
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{SALUTATIONS})(?: {_CAPITALISED}){{1,2}}+",
    ),
)


def candidate_spans(text: Column) -> Column:
    """Return an array of candidate spans with `kind`, `base`, `start`, `end`, `value` and `before` (preceding text).

    Offsets are in code points, with `end` exclusive. Each pattern yields its leftmost non-overlapping matches.
    Base matches that fail validation are dropped.
    """
    prechecks = F.struct(
        text.contains("@").alias("at_sign"),
        (text.contains("[at]") | text.contains("(at)")).alias("spelt_at"),
        text.rlike("[0-9]").alias("digit"),
    )
    matches = let(
        prechecks,
        lambda flags: F.array(
            *(_extract_matches(text, flags, spec) for spec in PII_PATTERNS)
        ),
    )
    spans = F.flatten(
        F.transform(F.filter(matches, lambda x: x.isNotNull()), _with_match_offsets)
    )
    return F.filter(
        spans,
        lambda span: F.when(span["base"], _passes_base_check(span)).otherwise(True),
    )


def _extract_matches(text: Column, prechecks: Column, spec: PiiPattern) -> Column:
    """Return the pattern's matches and the unmatched gaps around them, or null if there are no matches."""

    def with_gaps(values: Column) -> Column:
        columns = {"kind": F.lit(spec.kind), "base": F.lit(spec.base), "values": values}
        fields = [
            value.alias(name)
            for name, value in {**columns, "gaps": F.split(text, spec.pattern)}.items()
        ]
        return F.when(F.size(values) > 0, F.struct(*fields))

    matches = let(F.regexp_extract_all(text, F.lit(spec.pattern), 0), with_gaps)
    return F.when(prechecks[spec.needs], matches) if spec.needs else matches


def _with_match_offsets(found: Column) -> Column:
    """Convert matches to spans, computing end offsets as the cumulative sum of gap and match lengths."""
    values, gaps = found["values"], found["gaps"]
    ends = prefix_scan(
        F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
        lambda a, b: a + b,
    )

    def build_span(end: Column, i: Column) -> Column:
        return F.struct(
            found["kind"].alias("kind"),
            found["base"].alias("base"),
            (end - F.length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
        )

    return F.transform(ends, build_span)


def _passes_base_check(span: Column) -> Column:
    kind, value = span["kind"], span["value"]
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(kind == "card", passes_luhn(value, 16, 19))
        .when(kind == "phone", F.length(extract_digits(value)).between(8, 15))
        .otherwise(True)
    )

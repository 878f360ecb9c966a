"""Labeling functions for weak supervision. Each votes on a candidate span: 1 (PII), -1 (not PII) or 0 (abstain)."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.privacy.candidates import SALUTATIONS
from riskloom.llm.privacy.expressions import passes_iban_check, passes_luhn

# Typical format of each kind of PII.
TYPICAL_FORMATS = {
    "email": r"^[A-Za-z0-9].*[A-Za-z]{2}$",
    "ip": r"^[1-9][0-9]{0,2}(\.[0-9]{1,3}){3}$",
    "card": r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
    "phone": r"^[+(]|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$",
    "national_id": r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    "secret": r"^(?=.*[a-z])(?=.*[A-Z])(?=(?:[^0-9]*+[0-9]){4})[A-Za-z0-9]{32,}$",
}
# Values that match a candidate pattern but are invalid for that kind.
INVALID_FORMATS = {
    "national_id": r"^(000|666|9)|-00-|0000$",
    "birth_date": r"^(?!.*(19|20)[0-9]{2})",
    "card": r"^([0-9])(?:[ -]?\1)++$",
    "phone": r"^([0-9])(?:[ .-]?\1)++$",
}

# Common English, German, French and Spanish given names and surnames.
GIVEN_NAMES = """
    Alice Ana Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christopher Claire Daniel
    David Elizabeth Emily Emma Francisco François George Hans Isabel Isabelle James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Luis Manuel Margaret Maria María Marie
    Mary Matthew Michael Michel Monika Nancy Nathalie Nicolas Olivia Patricia Paul Pedro Peter Petra Philippe
    Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
SURNAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González Hernández
    Hoffmann Jackson Johnson Jones Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez
    Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner Weber Williams Wilson
""".split()
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way".split()
# Words indicating that a capitalised phrase names a place or an organisation.
INSTITUTION_WORDS = """
    Airport Bank Church City College Commons Company Corporation County Foundation Hospital Inc Institute License
    Ltd Museum New North Public Saint San School South States United University
""".split()

# Prefixes, suffixes and keywords that identify real values of each kind.
KNOWN_VALUES = {
    "email": r"(?i)\b(com|org|net|edu|gov|de|fr|es|uk|io)$",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)[0-9 -]{12}",
    "phone": r"^\+(1|33|34|39|41|43|44|49|52|61|81|86|91)",
    "iban": r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "address": rf" ({'|'.join(STREET_TYPES)})\b",
    "secret": r"^(AKIA|AIza|ghp_|gho_|glpat-|sk[-_]|xox[abp]-)",
    "name": rf"(^| )({'|'.join(GIVEN_NAMES)}) | ({'|'.join(SURNAMES)})$",
}
IMPERSONAL_VALUES = {
    "email": r"(?i)^(info|noreply|no-reply|support|sales|webmaster)\b",
    "ip": r"^(0|10|127|255|192\.168)\.",
    "phone": r"^(\+1 ?)?\(?8(00|88|77|66)\b",
    "secret": r"(?i)example|sample|dummy|xxxx",
    "name": rf"(^| )({'|'.join([*INSTITUTION_WORDS, *STREET_TYPES])})( |$)",
}

# Context keywords that precede each kind of PII. `NEGATIVE_CUES` precede non-personal numbers.
CUES = {
    "email": "e-?mail|contact|write to|courriel|correo",
    "ip": "ip|client|host|login from",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": "iban|account|konto|compte|cuenta",
    "national_id": "ssn|social security|taxpayer",
    "birth_date": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    "address": "address|lives|living|resides|adresse|dirección",
    "secret": "token|secret|password|key|bearer|passwort|contraseña",
}
NAME_CUES = f"{SALUTATIONS}|name is|name:|signed|regards,"
NEGATIVE_CUES = "version|build|order|invoice|isbn|ean|sku|serial|tracking|part|commit|checksum|sha[0-9]*|md5|timestamp"


def form_vote(span: Column) -> Column:
    return _vote(
        _matches_kind_pattern(span, "value", TYPICAL_FORMATS),
        _matches_kind_pattern(span, "value", INVALID_FORMATS),
    )


def checksum_vote(span: Column) -> Column:
    """Vote on card and IBAN checksums. Abstain when a card fails, since a mistyped card number is still PII."""
    valid_card = F.when(span["kind"] == "card", passes_luhn(span["value"], 13, 19))
    valid_iban = F.when(span["kind"] == "iban", passes_iban_check(span["value"]))
    return _vote(valid_card | valid_iban, ~valid_iban)


def known_value_vote(span: Column) -> Column:
    return _vote(_matches_kind_pattern(span, "value", KNOWN_VALUES), F.lit(False))


def impersonal_value_vote(span: Column) -> Column:
    return _vote(F.lit(False), _matches_kind_pattern(span, "value", IMPERSONAL_VALUES))


def cue_vote(span: Column) -> Column:
    patterns = {
        kind: _build_cue_pattern(cues, words_between=2) for kind, cues in CUES.items()
    }
    return _vote(
        _matches_kind_pattern(
            span,
            "before",
            {**patterns, "name": _build_cue_pattern(NAME_CUES, words_between=0)},
        ),
        F.lit(False),
    )


def counter_cue_vote(span: Column) -> Column:
    return _vote(
        F.lit(False),
        span["before"].rlike(_build_cue_pattern(NEGATIVE_CUES, words_between=1)),
    )


LABELERS: dict[str, Callable[[Column], Column]] = {
    "form": form_vote,
    "checksum": checksum_vote,
    "known_value": known_value_vote,
    "impersonal_value": impersonal_value_vote,
    "cue": cue_vote,
    "counter_cue": counter_cue_vote,
}


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    return F.coalesce(
        *(
            F.when(span["kind"] == kind, span[field].rlike(pattern))
            for kind, pattern in patterns.items()
        )
    )


def _build_cue_pattern(cues: str, words_between: int) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,{words_between}}}\P{{L}}*+\z"

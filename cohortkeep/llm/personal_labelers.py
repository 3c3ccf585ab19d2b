"""PII candidate detectors and the labeling functions that vote on them, as Spark expressions.

Patterns use Java regex syntax. The possessive quantifiers and lookbehinds do not change what
matches; they keep matching linear and avoid stack overflows on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exists,
    explode,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    split,
    substring,
    when,
)

from cohortkeep.functions.columns import let

# Common names and cue words in English, German, French and Spanish.
GIVEN_NAMES = """
    alice andreas anna antonio barbara camille carlos carmen daniel david elizabeth emily emma hans
    isabel jacques james jane javier jean jennifer john josé juan julia laura linda lucía manuel
    maria marie maría mary michael nathalie patricia paul peter pierre richard robert sarah sophie
    stefan susan thomas ursula william wolfgang
""".split()
SURNAMES = """
    becker bernard brown davis dubois dupont durand fernández fischer garcia garcía gonzález
    johnson jones lefebvre lópez martin martínez meyer miller moreau müller pérez rodríguez sánchez
    schmidt schneider smith taylor wagner weber williams wilson
""".split()
# Street types that precede the street name, follow it, or are attached to it as a suffix.
LEADING_STREET_TYPES = (
    "allée avenida avenue boulevard calle chemin impasse paseo plaza quai rue".split()
)
TRAILING_STREET_TYPES = "avenue boulevard drive lane road street".split()
STREET_SUFFIXES = "allee damm gasse platz strasse straße weg".split()
STREET_WORDS = [*LEADING_STREET_TYPES, *TRAILING_STREET_TYPES, *STREET_SUFFIXES]
ARTICLES = "a an das der die el la le les los the".split()
PLACE_CUES = "across en in into nach near".split()
# Words that are capitalised only because they start a sentence.
SENTENCE_STARTERS = """
    after also and as ask at before but by call for from hello hi however if in last later meet now
    on only so thanks the then to today tomorrow when while with yesterday
""".split()
CALENDAR_WORDS = """
    monday tuesday wednesday thursday friday saturday sunday january february march april may june
    july august september october november december
""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo".split()
ORGANIZATION_WORDS = """
    agency bank city college company corporation county department foundation gmbh inc institute
    kingdom license ltd museum republic river school software states university version
""".split()
PERSON_CUES = """
    author contact dear dr frau herr madame mme monsieur mr mrs ms name named nom nombre patient
    prof regards señor señora signed sincerely sr sra
""".split()
PII_CUES = """
    account address adresse birth born call card contact correo dirección dob email fax iban ip
    konto lives mail mobile passport phone ssn tel telefon teléfono téléphone write
""".split()
NON_PII_CUES = """
    build chapter doi figure invoice isbn model order page pages price release section serial sku
    table total version
""".split()

MAX_GAZETTEER_WORDS = 100_000


class Detector(NamedTuple):
    """Generates candidate spans from ``pattern``. Matches that pass the optional ``check`` are ``sure``.

    ``hint`` is a prefilter regex: a text can only contain a match if it also matches ``hint``.
    """

    kind: str
    pattern: str
    hint: str
    check: Callable[[Column], Column] | None = None


class Labeler(NamedTuple):
    """A labeling function that votes for or against candidates of its ``kinds`` when ``test`` is true."""

    name: str
    personal: bool
    kinds: tuple[str, ...]
    test: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, "[.]"), lambda octet: octet.rlike("^0*+(1?.?.?|2[0-4].|25[0-5])$")
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda _: lit(True),
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", _is_ipv4_address
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", _is_phone_number),
)
_NAME_WORD = r"\p{Lu}(?:'\p{Lu})?+\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
# A single capitalised word is a candidate only mid-sentence or after an honorific.
_MID_SENTENCE = r"(?<=[\p{Ll},:] |(?:Dr|Mr|Mrs|Ms|Prof|Sr|Sra)\. )"
_NOT_SENTENCE_STARTER = rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{'|'.join(PERSON_CUES + SENTENCE_STARTERS)})(?!\p{{L}}))"
_NAMED_STREET = (
    rf"(?iu:{'|'.join(LEADING_STREET_TYPES)})(?: (?:de|del|des|du|la|las|le|los)){{0,2}}"
    rf"(?: (?:[dl]')?{_NAME_WORD}){{1,3}}"
)
_ADDRESS = (
    rf"(?=[0-9])(?<![\w.])[0-9]{{1,5}}(?:,? {_NAMED_STREET}|(?: {_NAME_WORD}){{2,3}})"
    rf"|{_NOT_SENTENCE_STARTER}(?:{_NAMED_STREET},?|(?:{_NAME_WORD}(?<=er) )?{_NAME_WORD})"
    r" [0-9]{1,3}[a-z]?(?![\w-]|[.,][0-9])"
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "name",
        rf"{_NOT_SENTENCE_STARTER}(?:{_NAME_WORD}(?: {_NAME_WORD}){{1,2}}|{_MID_SENTENCE}{_NAME_WORD})",
        rf" (?=\p{{Lu}}){_MID_SENTENCE}",
    ),
    Detector("address", _ADDRESS, "[0-9]"),
    Detector("number", r"(?<![\w(])\(?[0-9][0-9 ()./-]{5,24}[0-9](?![0-9])", "[0-9]"),
    Detector(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b", "[0-9]"
    ),
    Detector(
        "masked_email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        r"[\[(]at",
    ),
)


def regex_predicate(pattern: str) -> Callable[[Column], Column]:
    """Build a predicate that checks whether a candidate fully matches ``pattern``."""
    return lambda span: span.value.rlike(rf"\A(?:{pattern})\z")


def gazetteer_predicate(words: Sequence[str] | DataFrame) -> Callable[[Column], Column]:
    """Build a predicate that checks whether a candidate contains a gazetteer word.

    Args:
        words: Lowercase words, or a DataFrame with a ``word`` column.

    Raises:
        ValueError: The DataFrame has more than ``MAX_GAZETTEER_WORDS`` distinct words, too many to
            serialize with every task.
    """
    if isinstance(words, DataFrame):
        distinct_words = words.select(explode(extract_words(col("word")))).distinct()
        words = [
            row[0] for row in distinct_words.limit(MAX_GAZETTEER_WORDS + 1).collect()
        ]
        if len(words) > MAX_GAZETTEER_WORDS:
            raise ValueError(
                f"A gazetteer may have at most {MAX_GAZETTEER_WORDS:,} words."
            )
    return lambda span: exists(
        extract_words(span.value), lambda word: word.isin(list(words))
    )


def context_predicate(words: list[str], window_size: int) -> Callable[[Column], Column]:
    """Build a predicate that matches lowercase ``words`` in the ``window_size`` words before a candidate."""
    return lambda span: exists(
        F.slice(reverse(extract_words(span.before)), 1, window_size),
        lambda word: word.isin(words),
    )


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


_BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)
_PII_DETAIL_KINDS = (*_BASE_KINDS, "address", "number", "iban", "masked_email")
_SOCIAL_SECURITY = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
_NATIONAL_PHONE = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}"
_YEARS_OR_AMOUNT = r"(?:19|20)\d\d ?[-/] ?(?:19|20)\d\d|\d+\.\d+|\d{1,3}(?:[ .]000)+"
_COMPOUND_STREET = rf".*\p{{L}}(?:{'|'.join(STREET_SUFFIXES)}) \w+"

LABELERS = (
    Labeler("passes_check", True, _BASE_KINDS, lambda span: span.sure),
    Labeler("fails_check", False, _BASE_KINDS, lambda span: ~span.sure),
    Labeler(
        "id_format",
        True,
        ("number",),
        regex_predicate(f"{_SOCIAL_SECURITY}|{_NATIONAL_PHONE}"),
    ),
    Labeler("amount_format", False, ("number",), regex_predicate(_YEARS_OR_AMOUNT)),
    Labeler(
        "iban_format",
        True,
        ("iban",),
        regex_predicate("(?:AT|BE|CH|DE|ES|FR|GB|IT|NL).{14,}"),
    ),
    Labeler(
        "domain_format",
        True,
        ("email", "masked_email"),
        regex_predicate(r".*\W[a-z]{2,3}"),
    ),
    Labeler("given_name", True, ("name",), gazetteer_predicate(GIVEN_NAMES)),
    Labeler("surname", True, ("name",), gazetteer_predicate(SURNAMES)),
    Labeler("street", True, ("address",), gazetteer_predicate(STREET_WORDS)),
    Labeler("street_ending", True, ("address",), regex_predicate(_COMPOUND_STREET)),
    Labeler(
        "numbered_thing",
        False,
        ("address",),
        gazetteer_predicate(NON_PII_CUES + ORGANIZATION_WORDS),
    ),
    Labeler(
        "calendar", False, ("address", "name"), gazetteer_predicate(CALENDAR_WORDS)
    ),
    Labeler(
        "mail_provider",
        True,
        ("email", "masked_email"),
        gazetteer_predicate(MAIL_PROVIDERS),
    ),
    Labeler(
        "public_name",
        False,
        ("name",),
        gazetteer_predicate(ORGANIZATION_WORDS + STREET_WORDS),
    ),
    Labeler("person_cue", True, ("name",), context_predicate(PERSON_CUES, 2)),
    Labeler("article", False, ("name",), context_predicate(ARTICLES, 1)),
    Labeler("place_cue", False, ("name",), context_predicate(PLACE_CUES, 1)),
    Labeler("detail_cue", True, _PII_DETAIL_KINDS, context_predicate(PII_CUES, 3)),
    Labeler(
        "impersonal_cue",
        False,
        (*_PII_DETAIL_KINDS, "name"),
        context_predicate(NON_PII_CUES, 2),
    ),
)

"""PII kind definitions: candidate patterns and the rules used by the labelers.

Patterns are Java regular expressions. Their possessive quantifiers and lookbehinds don't change
what they match; they keep matching linear and avoid stack overflows on long alphanumeric runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    substring,
    transform,
    translate,
    when,
)

from plumbline.llm.expressions import let

Test = Callable[[Column], Column]

# Gazetteers.
GIVEN_NAMES = """Ahmed Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Daniel David
    Elizabeth Emily Emma Fatima Hans Isabel James Jane Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Karen Klaus Laura Linda Lisa Luis Maria Marie Mark Mary María Matthew Michael Michel
    Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas
    Ursula Wei William"""
TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra"
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Terrace Way"
)
TOP_LEVEL_DOMAINS = "au ca ch com de edu es eu fr gov in info io it jp net nl org uk us"
CALLING_CODES = "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 82 86 90 91"
CARD_ISSUER_PREFIXES = "34 35 36 37 4 51 52 53 54 55 6011 62 65"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-"
# Negative signals: words that usually precede non-PII numbers or codes, and placeholder values.
COUNTER_CUES = (
    "build checksum commit digest hash invoice isbn md5 order release sha sku version"
)
PLACEHOLDER = (
    r"(?i)(\w)\1{6}|123456789|xxxx|changeme|dummy|your[_-]|\b(?:jane|john) doe\b"
)


def any_word_pattern(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated words."""
    return f"(?:{'|'.join(words.split())})"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        name: Label assigned to detected spans.
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        cues: Context words that indicate this kind when they precede a candidate.
        marker: Cheap prefilter regex that must match any text containing a candidate.
        plausible: Predicate that a match must satisfy to become a candidate.
        check: Validation rule, such as a checksum, that real values pass.
        is_base: Whether `check` alone decides, regardless of the model's score.
        layout: Regex for the conventional format.
        gazetteer: Regex for candidates with a known name, prefix or suffix.
        needs_cue: Whether most candidates without a cue are false positives.
    """

    name: str
    pattern: str
    cues: str
    marker: str = "[0-9]"
    plausible: Test | None = None
    check: Test | None = None
    is_base: bool = False
    layout: str | None = None
    gazetteer: str | None = None
    needs_cue: bool = False


def _matches(pattern: str) -> Test:
    return lambda value: value.rlike(pattern)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Test:
    return lambda value: length(_digits(value)).between(min_digits, max_digits)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(split(reverse(_digits(value)), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    def compute_remainder(iban: Column) -> Column:
        rotated = concat(substring(iban, 5, 40), substring(iban, 1, 4))
        return aggregate(split(rotated, ""), lit(0), update_remainder)

    return let(translate(value, " ", ""), compute_remainder) == 1


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_WORD = r"\p{Lu}\p{Ll}++"

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact correo courriel email mail mailto write",
        marker="@",
        check=lambda _: lit(True),
        is_base=True,
        layout=r"^[A-Za-z]++[._][A-Za-z0-9]++@",
        gazetteer=rf"(?i)\.{any_word_pattern(TOP_LEVEL_DOMAINS)}$",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client host ip login server",
        check=_matches(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        is_base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        plausible=_has_digit_count(12, 19),
        check=_passes_luhn,
        is_base=True,
        layout=r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        gazetteer=f"^{any_word_pattern(CARD_ISSUER_PREFIXES)}",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        check=_has_digit_count(9, 15),
        is_base=True,
        layout=r"^\+[0-9]{1,3} \(?[0-9]{1,4}\)? ",
        gazetteer=rf"^\+{any_word_pattern(CALLING_CODES)}",
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+().-])(?<![0-9)] )(?:[0-9]{3}\.[0-9]{3}\.[0-9]{4}"
        r"|(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{2,8}(?:[ -][0-9]{2,4}){0,3})(?!\w|[ .-][0-9])",
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        plausible=_has_digit_count(9, 11),
        check=_matches(
            r"^\(?0[1-9]|^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$"
        ),
        layout=r"^\(",
    ),
    PiiKind(
        "national_id",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues="security social ssn taxpayer",
        check=_matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account bank compte cuenta iban konto",
        check=_passes_mod_97,
        gazetteer=f"^{any_word_pattern(IBAN_COUNTRIES)}",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        cues="apikey auth bearer credential key passwd password secret token",
        plausible=lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        layout=r"^[A-Z]{4}[A-Z0-9]{16}$|^[a-z_]{2,10}[_-][\w-]{20,}+$",
        gazetteer=f"^{any_word_pattern(KEY_PREFIXES)}",
        needs_cue=True,
    ),
    PiiKind(
        "birth_date",
        r"(?=[0-9])\b(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4})\b",
        cues="birth birthday born dob geboren nacimiento naissance",
        needs_cue=True,
    ),
    PiiKind(
        "address",
        rf"(?=[0-9])\b[0-9]{{1,5}} (?:{_WORD} ){{1,3}}{any_word_pattern(STREET_TYPES)}\b",
        cues="address deliver home live lives resides ship",
        gazetteer=f"{any_word_pattern(STREET_TYPES)}$",
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        cues="contact correo courriel email mail write",
        marker=r"[\[(][aA][tT]",
        layout=r"(?i)[\[(]dot[\])]",
        gazetteer=rf"(?i)\b{any_word_pattern(TOP_LEVEL_DOMAINS)}$",
    ),
    PiiKind(
        "name",
        rf"(?=[A-Z])(?<!\p{{L}})(?:{any_word_pattern(GIVEN_NAMES)} |(?<=\b{any_word_pattern(TITLES)}\.? |name is ))"
        rf"{_WORD}(?: {_WORD})?",
        cues=f"dear name regards signed sincerely {TITLES}",
        marker=r" \p{Lu}",
        gazetteer=f"^{any_word_pattern(GIVEN_NAMES)} (?!Doe$)",
    ),
)

"""Personal data (PII) kinds and the labeling functions that vote on candidate spans.

The patterns use possessive quantifiers and match only from the start of a character run, so they
run in linear time without growing the stack on texts of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    transform,
    when,
)

_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# Gazetteers.
_MAIL_PROVIDERS = (
    "aol|gmail|gmx|hotmail|icloud|mail|orange|outlook|proton|web|yahoo|yandex"
)
_CARD_ISSUERS = "2[2-7]|3[047]|35|4|5[1-5]|6[025]"
_CALLING_CODES = "1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-5]"
_KEY_PREFIXES = "AIza|AKIA|eyJ|gh[pousr]_|glpat-|hf_|sk[-_]|xox[abp]-"
_IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE"
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andreas|Anna|Antonio|Carlos|Carmen|Claire|Daniel|David|Elena|Elizabeth|Emily|"
    "Emma|Fatima|Hans|James|Jane|Javier|Jean|Jennifer|John|José|Juan|Julia|Laura|Linda|Luis|Maria|"
    "María|Marie|Mary|Michael|Mohammed|Olga|Paul|Peter|Pierre|Priya|Robert|Sabine|Sarah|Sophie|"
    "Susan|Thomas|Wei|William|Yuki"
)
_NON_PERSON_WORDS = (
    "Airport|Avenue|Bank|College|Company|Hospital|Inc|Ltd|Park|Road|Street|University"
)
_PLACEHOLDERS = "dummy|example|placeholder|sample|xxxx|0000.?0000|123.?45.?6.?789"

# Context words that suggest the following value is not personal data.
_NEGATIVE_CUES = (
    "build|checksum|commit|hash|invoice|isbn|md5|order|part|release|sha[0-9]*|version"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_values(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    terms = transform(reverse(_digit_values(value)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_iban(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


@dataclass(frozen=True)
class PersonalDataKind:
    """A kind of personal data. `pattern` extracts candidates from texts that pass `trigger`.

    The labeling functions use the other fields: preceding context words (`cues`), the typical
    format (`layout`), known values (`gazetteer`), and a check every true match passes (`valid`).
    """

    name: str
    trigger: str
    pattern: str
    cues: str
    layout: str | None = None
    gazetteer: str | None = None
    valid: Callable[[Column], Column] | None = None


# Cheap prefilters that let most texts skip most patterns.
TRIGGERS: dict[str, Callable[[Column], Column]] = {
    "at_sign": lambda text: text.contains("@"),
    "digit": lambda text: text.rlike("[0-9]"),
    "spelled_at": lambda text: text.contains("at]")
    | text.contains("at)")
    | text.contains(" dot "),
    "space": lambda text: text.contains(" "),
}

# Rule-based kinds: valid matches are always accepted and invalid ones are always rejected.
BASE_KINDS = (
    PersonalDataKind(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|correo|courriel|e-?mail|from|write to",
        layout=r"\.[A-Za-z]{2,}$",
        gazetteer=rf"(?i)@(?:{_MAIL_PROVIDERS})\.",
        valid=lambda value: lit(True),
    ),
    PersonalDataKind(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address|client|from|host|ip|server",
        layout=r"^[1-9][0-9]{1,2}\.",
        valid=lambda value: value.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}$"),
    ),
    PersonalDataKind(
        "card",
        "digit",
        "[0-9](?:[ -]?[0-9])++",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        layout="^[0-9]{4}(?:[ -]?[0-9]{4}){3}$",
        gazetteer=f"^(?:{_CARD_ISSUERS})",
        valid=_is_card_number,
    ),
    PersonalDataKind(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
        layout=r"^\+[0-9]{1,3}[ (-]",
        gazetteer=rf"^\+(?:{_CALLING_CODES})",
        valid=lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)

# Model-based kinds: the classifier decides which candidates are accepted.
LEARNED_KINDS = (
    PersonalDataKind(
        "spelled_email",
        "spelled_at",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]++)++",
        cues="contact|correo|courriel|e-?mail|reach|write to",
        layout=r"[\[(]at[\])]| dot (?:com|de|edu|es|fr|net|org)$",
        gazetteer=rf"(?i)\bat\W+(?:{_MAIL_PROVIDERS})\b",
    ),
    PersonalDataKind(
        "local_phone",
        "digit",
        r"[(0-9](?<![0-9].)(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}",
        cues="call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
        layout=r"^\([0-9]{3}\)",
    ),
    PersonalDataKind(
        "national_id",
        "digit",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        cues="identity|social security|ssn|taxpayer",
        layout="^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    PersonalDataKind(
        "bank_account",
        "digit",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        cues="account|compte|cuenta|iban|konto",
        gazetteer=f"^(?:{_IBAN_COUNTRIES})",
        valid=_is_iban,
    ),
    PersonalDataKind(
        "secret",
        "digit",
        "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        cues="auth|bearer|credentials?|(?:api)?key|passwd|password|secret|token",
        gazetteer=f"^(?:{_KEY_PREFIXES})",
    ),
    PersonalDataKind(
        "name",
        "space",
        r"[A-ZÀ-Þ]\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        cues="author|dear|dr|frau|herr|mme|mr|mrs|ms|name|patient|prof|signed|sra?",
        gazetteer=f"^(?:{_GIVEN_NAMES}) ",
    ),
)

KINDS = BASE_KINDS + LEARNED_KINDS


def by_kind(build_expr: Callable[[PersonalDataKind], Column | None]) -> Column:
    """Select the expression for each row's `kind_no`, or null if that kind has no expression."""
    cases = ((kind_no, build_expr(kind)) for kind_no, kind in enumerate(KINDS))
    return coalesce(
        *(when(col("kind_no") == n, expr) for n, expr in cases if expr is not None)
    )


def _vote(yes: Column | bool = False, no: Column | bool = False) -> Column:
    return when(lit(no), -1).when(lit(yes), 1).otherwise(0)


def _is_preceded_by_cue(cues: str) -> Column:
    """Check whether a cue precedes the candidate, with at most two short words in between."""
    return col("before").rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W+\p{{L}}{{1,6}}){{0,2}}\W+$"
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote of 1, -1 or 0 (abstain) on (kind_no, before, value, after)."""
    value = col("value")
    is_valid = by_kind(lambda kind: kind.valid and kind.valid(value))
    is_embedded = col("before").rlike(r"(?:[\p{L}0-9]|[0-9][./-])\z") | col(
        "after"
    ).rlike(r"^(?:\p{L}|[./-]?[0-9])")
    return {
        "validity": _vote(yes=is_valid, no=~is_valid),
        "layout": _vote(
            yes=by_kind(lambda kind: kind.layout and value.rlike(kind.layout))
        ),
        "boundary": _vote(no=is_embedded),
        "gazetteer": _vote(
            yes=by_kind(lambda kind: kind.gazetteer and value.rlike(kind.gazetteer))
        ),
        "stop_list": _vote(
            no=value.rlike(f" (?:{_NON_PERSON_WORDS})$|(?i:{_PLACEHOLDERS})")
        ),
        "cue": _vote(yes=by_kind(lambda kind: _is_preceded_by_cue(kind.cues))),
        "counter_cue": _vote(no=_is_preceded_by_cue(_NEGATIVE_CUES)),
    }


def span_features() -> dict[str, Column]:
    """Return binary features that no labeler votes on. The classifier learns their weights."""
    features = {
        "quoted": col("before").rlike(r"[\"']\z") & col("after").rlike("^[\"']"),
        "assigned": col("before").rlike(r"[:=] ?[\"']?\z"),
        "starts_sentence": col("before").rlike(r"(?:^|\n|[.!?] )\z"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}

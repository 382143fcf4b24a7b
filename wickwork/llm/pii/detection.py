"""Detect PII mentions and normalize each to a canonical value."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    substr,
    when,
)

from wickwork.llm.documents import bind_once
from wickwork.llm.pii.alphabets import (
    ALL_GIVEN_NAMES,
    GENDERED_ENDINGS,
    NAME_INTRODUCTIONS,
    STREET_PARTICLES,
    STREET_TYPES,
    TITLES,
)

_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}])"
_RIGHT_BOUNDARY = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]{1,4}"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
)
_NAME_WORD = r"\p{Lu}\p{Ll}[\p{L}\p{M}]{0,40}+"
_GIVEN_NAME = "|".join(ALL_GIVEN_NAMES)

_STREET_TYPE = {
    language: f"(?:{'|'.join(words)})" for language, words in STREET_TYPES.items()
}
_STREET_NAME = rf"(?:(?:{'|'.join(STREET_PARTICLES)}) ){{0,2}}{_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,2}}"
_STREET_ADDRESSES = (
    rf"\d{{1,5}} {_STREET_NAME} {_STREET_TYPE['English']}",
    rf"\d{{1,4}},? {_STREET_TYPE['French']} {_STREET_NAME}",
    rf"{_NAME_WORD}(?= \d)(?<={_STREET_TYPE['German']}) \d{{1,3}}[a-z]?",
    rf"{_STREET_TYPE['Spanish']} {_STREET_NAME},? \d{{1,4}}",
)

# Patterns for entity kinds identifiable by format alone. Card numbers match even with an invalid check digit.
_NUMERIC_PATTERNS = {
    "ipv4": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": rf"{_NORTH_AMERICAN_PHONE}|\+[1-9]\d{{0,2}}(?:[ .-]?\(\d{{1,4}}\))?(?:[ -]?\d){{7,12}}",
}
_FORMAT_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ipv6": rf"{_HEX}:(?:(?:{_HEX}:){{6}}{_HEX}|(?:{_HEX}:){{1,5}}(?::{_HEX}){{1,5}})",
    "mac": r"[0-9a-fA-F]{2}(?::[0-9a-fA-F]{2}){5}",
    "street": rf"(?=[\d\p{{Lu}}])(?:{'|'.join(_STREET_ADDRESSES)})",
    "iban": r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
}
_SECRET = (
    r"(?=[A-Za-z0-9+/_-]{12})(?<=(?i:password|passwd|secret|token|api_?key)[\"']? {0,2}[:=] {0,2}[\"']?)"
    r"(?=[A-Za-z+/_-]*+\d)[A-Za-z0-9+/_-]++"
)
_STRUCTURED = "|".join(
    [
        *_FORMAT_PATTERNS.values(),
        rf"(?=[\d+(])(?<!\d\.)(?:{'|'.join(_NUMERIC_PATTERNS.values())})(?!\.\d)",
        _SECRET,
    ]
)

_ADDITIONAL_NAME = rf"[ -](?:\p{{Lu}}[.'’] ?)?{_NAME_WORD}"
_NAME_START_PATTERNS = (
    rf"(?:{'|'.join(TITLES)})\.? (?:\p{{Lu}}[.'’] ?)?{_NAME_WORD}",
    rf"(?:{_GIVEN_NAME}){_ADDITIONAL_NAME}",
    rf"(?<=(?iu:{'|'.join(NAME_INTRODUCTIONS)}) ){_NAME_WORD}",
    # Two words followed by an email address that repeats them, as in an email header.
    rf"(?<given>{_NAME_WORD}) (?<family>{_NAME_WORD})(?=[,:]? [<(]?(?iu:\k<given>[._]\k<family>)\d{{0,4}}@)",
)
_PERSON = rf"(?=\p{{Lu}}\p{{Ll}}){_LEFT_BOUNDARY}(?:{'|'.join(_NAME_START_PATTERNS)})(?:{_ADDITIONAL_NAME}){{0,2}}"
_GENDERED_ENDING = rf"(?iu)(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})$"

# Entity kinds whose canonical value is their trailing alphanumeric characters, ignoring separators.
FORMATTED_KINDS = ("phone", "card", "ssn", "iban")


def mention_pattern(text: Column) -> Column:
    """Build a regular expression that matches all mentions in ``text``.

    A person is detected by a title, an introductory phrase, a known given name before another name, or an email address
    that follows the name and repeats it. Each word of that name then matches anywhere in the text, including alone or
    in uppercase. All other known given names in that text match too, since an unreplaced name could be confused with
    another person's surrogate.
    """
    full_names = concat_ws(" ", regexp_extract_all(text, lit(_PERSON), 0))
    name_tokens = array_except(
        regexp_extract_all(full_names, lit(_NAME_WORD), 0), lit(TITLES)
    )
    name_pattern = bind_once(
        name_tokens,
        lambda tokens: concat_ws(
            "|", lit("(?!)"), tokens, when(size(tokens) > 0, _GIVEN_NAME)
        ),
    )
    return concat(
        lit(rf"{_LEFT_BOUNDARY}(?:{_STRUCTURED}|(?=\p{{Lu}})(?iu:"),
        name_pattern,
        lit(f")){_RIGHT_BOUNDARY}"),
    )


def classify_mention(mention: Column) -> Column:
    conditions = {
        kind: _full_match(mention, pattern)
        for kind, pattern in (_FORMAT_PATTERNS | _NUMERIC_PATTERNS).items()
    }
    conditions["given_name"] = lower(mention).isin(
        [name.lower() for name in ALL_GIVEN_NAMES]
    )
    conditions["family_name"] = _full_match(mention, r"[\p{L}\p{M}]+")
    return reduce(
        lambda acc, kind: when(conditions[kind], kind).otherwise(acc),
        reversed(conditions),
        lit("secret"),
    )


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical value, without formatting, insignificant case, phone country code or gendered suffix."""
    alphanumeric = regexp_replace(mention, "[^A-Za-z0-9]", "")
    national_number = when(
        _full_match(mention, _NORTH_AMERICAN_PHONE), right(alphanumeric, lit(10))
    ).otherwise(substr(alphanumeric, lit(3)))
    return (
        when(kind == "phone", national_number)
        .when(kind.isin(*FORMATTED_KINDS), alphanumeric)
        .when(kind == "secret", mention)
        .when(
            kind == "family_name", lower(regexp_replace(mention, _GENDERED_ENDING, ""))
        )
        .otherwise(lower(mention))
    )


def gendered_ending(mention: Column) -> Column:
    return regexp_extract(mention, _GENDERED_ENDING, 0)


def tokenize_address(address: Column) -> Column:
    """Split a lowercase address into characters, keeping street types and particles as whole tokens."""
    keywords = "|".join([*_STREET_TYPE.values(), *STREET_PARTICLES]).lower()
    keyword_pattern = (
        f"(?:{_LEFT_BOUNDARY}(?:{keywords})|{_STREET_TYPE['German']}){_RIGHT_BOUNDARY}"
    )
    return regexp_extract_all(address, lit(f"{keyword_pattern}|."), 0)


def _full_match(mention: Column, pattern: str) -> Column:
    return mention.rlike(rf"\A(?:{pattern})\z")

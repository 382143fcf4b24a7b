"""Column expressions that generate candidate surrogates and format them to match the original mention."""

import hashlib
import hmac
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    floor,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    sha2,
    split,
    str_to_map,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from wickwork.llm.documents import bind_once
from wickwork.llm.pii.alphabets import GIVEN_NAMES, LETTERS
from wickwork.llm.pii.detection import (
    FORMATTED_KINDS,
    gendered_ending,
    tokenize_address,
)

# The block size and the two pads of HMAC-SHA256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C

# After this many collisions, assume the format's value space is nearly exhausted and widen it.
_ATTEMPTS_PER_WIDTH = 3


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    ).ljust(_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key))
        for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def substitute_given_name(key: bytes, value: Column) -> Column:
    """Map a name to the next of the same script and gender in a keyed cycle: one-to-one, and never to itself."""
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    return str_to_map(lit(",".join(map(":".join, successors.items()))))[value]


def propose_surrogate(
    kind: Column, value: Column, digest: Column, attempt: Column
) -> Column:
    """Derive a candidate of the same kind, script and format from ``digest``. Later attempts may yield longer values."""
    extra_width = floor(attempt / _ATTEMPTS_PER_WIDTH).cast("int")

    def sample_int(pos: Column, n_choices: Column | int) -> Column:
        return pmod(xxhash64(digest, pos), lit(n_choices)).cast("int")

    def sample_char(alphabet: str, pos: Column) -> Column:
        return substring(lit(alphabet), sample_int(pos, len(alphabet)) + 1, 1)

    def replace_within_script(char: Column, pos: Column) -> Column:
        def sample_letter(script: str) -> Column:
            even, odd = LETTERS[script]
            return when(pos % 2 == 0, sample_char(even, pos)).otherwise(
                sample_char(odd, pos)
            )

        replacement = when(char.rlike(r"\p{N}"), sample_int(pos, 10).cast("string"))
        replacement = replacement.when(char.rlike(r"\P{L}"), char)
        for script in LETTERS:
            replacement = replacement.when(
                char.rlike(rf"\p{{Is{script}}}"), sample_letter(script)
            )
        return replacement.otherwise(sample_letter("Latin"))

    def replace_within_class(char: Column, pos: Column) -> Column:
        char_classes = (
            "0123456789",
            "abcdef",
            "ABCDEF",
            "ghijklmnopqrstuvwxyz",
            "GHIJKLMNOPQRSTUVWXYZ",
        )
        replacements = (
            when(contains(lit(chars), char), sample_char(chars, pos))
            for chars in char_classes
        )
        return coalesce(*replacements, char)

    def replace_address_token(token: Column, pos: Column) -> Column:
        keyword_or_digit = when(length(token) > 1, token).when(
            token.rlike(r"\d"), sample_char("123456789", pos)
        )
        return keyword_or_digit.otherwise(replace_within_script(token, pos))

    def replace_octet(digits: Column, pos: Column) -> Column:
        minimum, n_choices = (
            lit(options)[length(digits) - 1] for options in ([1, 10, 100], [9, 90, 155])
        )
        return (
            when(extra_width > 0, sample_int(pos, 256))
            .otherwise(minimum + sample_int(pos, n_choices))
            .cast("string")
        )

    top_level_domain = when(
        kind == "email", regexp_extract(value, r"\.[^.]+$", 0)
    ).otherwise("")
    stem = left(value, length(value) - length(top_level_domain))
    stem = concat(repeat(left(value, lit(1)), extra_width), stem)

    def with_check_digits(candidate: Column) -> Column:
        card_case = when(kind == "card", _build_card_number(value, candidate))
        return card_case.when(kind == "iban", _build_iban(value, candidate)).otherwise(
            candidate
        )

    return (
        when(
            kind.isin("email", "family_name"),
            concat(_map_characters(stem, replace_within_script), top_level_domain),
        )
        .when(
            kind == "street",
            concat_ws("", transform(tokenize_address(stem), replace_address_token)),
        )
        .when(
            kind == "ipv4",
            concat_ws(".", transform(split(value, r"\."), replace_octet)),
        )
        .otherwise(
            bind_once(_map_characters(value, replace_within_class), with_check_digits)
        )
    )


def apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's separators, country code, gendered suffix and capitalization to the surrogate."""

    def apply_layout(char: Column, pos: Column) -> Column:
        offset_from_end = regexp_count(substr(mention, pos + 1), lit("[A-Za-z0-9]"))
        should_replace = char.rlike("[A-Za-z0-9]") & (
            offset_from_end <= length(surrogate)
        )
        return when(
            should_replace, substring(surrogate, -offset_from_end, 1)
        ).otherwise(char)

    def apply_case(char: Column, pos: Column) -> Column:
        is_all_upper = mention.rlike(r"\p{Lu}") & ~mention.rlike(r"\p{Ll}")
        is_upper = is_all_upper | substring(mention, pos + 1, 1).rlike(r"\p{Lu}")
        return when(is_upper, upper(char)).otherwise(char)

    suffix = when(kind == "family_name", gendered_ending(mention)).otherwise("")
    return (
        when(kind.isin(*FORMATTED_KINDS), _map_characters(mention, apply_layout))
        .when(kind.isin("secret", "ipv4"), surrogate)
        .otherwise(concat(_map_characters(surrogate, apply_case), suffix))
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return concat_ws("", transform(_split_characters(text), func))


def _build_card_number(value: Column, candidate: Column) -> Column:
    """Preserve the leading network digit and Luhn remainder, so the result is valid exactly when the original is."""
    payload = concat(
        left(value, lit(1)), substring(candidate, 2, length(candidate) - 2)
    )
    return concat(
        payload,
        pmod(_luhn_sum(value) - _luhn_sum(concat(payload, lit("0"))), lit(10)).cast(
            "string"
        ),
    )


def _luhn_sum(digits: Column) -> Column:
    terms = transform(
        _split_characters(reverse(digits)),
        lambda digit, pos: digit.cast("int") * (1 + pos % 2),
    )
    return aggregate(
        terms,
        lit(0),
        lambda total, term: total + when(term > 9, term - 9).otherwise(term),
    )


def _build_iban(value: Column, candidate: Column) -> Column:
    """Preserve the country code and compute ISO 7064 check digits for the new account number."""
    country = left(value, lit(2))
    account = substr(candidate, lit(5))

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

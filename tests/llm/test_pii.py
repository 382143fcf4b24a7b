import hmac
import ipaddress
import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import frame, edge_case_texts
from wickwork.llm.pii import assign_surrogates, pseudonymize
from wickwork.llm.pii.alphabets import GIVEN_NAMES
from wickwork.llm.pii.surrogates import hmac_sha256

# All people, numbers and secrets in this file are fake test data.
KEY = b"a key for the tests"
MENTIONS = {
    "people": [
        "Maria Quillfeather",
        "Mr. Quillfeather",
        "QUILLFEATHER",
        "Maria",
        "John O'Zorn",
        "Dr Vex",
    ],
    "scripts": ["Анна Плюмова", "Иван Плюмов", "Ελένη Ζορμπάκου", "почта@пример.рф"],
    "emails": [
        "jo.99@mail.example.com",
        "JO.99@MAIL.EXAMPLE.COM",
        "jo.98@mail.example.com",
    ],
    "phones": [
        "+1 (184) 555-0166",
        "184-555-0166",
        "+44 20 7946 0958",
        "+442079460958",
    ],
    "cards": [
        "4111 1111 1111 1111",
        "4111111111111111",
        "4111111111111112",
        "3782 822463 10005",
    ],
    "addresses": ["192.0.2.44", "2001:db8::8a2e:370"],
    "others": [
        "000-12-3456",
        "GB82 WEST 1234 5698 7654 32",
        'token = "00ff00ff00ff00ff"',
    ],
    "elsewhere": ["jo.99@mail.example.com", "Mrs. Quillfeather"],
    "streets": [
        "221 Old Plumb Street",
        "12, rue de la Zorbe",
        "Pflaumenstraße 7b",
        "Calle del Zorzal, 40",
    ],
    "devices": ["00:00:5e:00:53:af", "00:00:5E:00:53:AF"],
}
NON_PII_TEXTS = [
    *edge_case_texts(),
    "Version 1.2.3.4.5 of Apache License 2.0",
    "2024-01-15 12:30:45 3.1415926535897932 std::abs",
]


@pytest.fixture(scope="module")
def rows(strained):
    texts = [
        "; ".join(mentions) + "." for mentions in MENTIONS.values()
    ] + NON_PII_TEXTS
    return sorted(pseudonymize(frame(strained, list(enumerate(texts))), KEY).collect())


@pytest.fixture(scope="module")
def new(rows):
    return {
        group: row.text.removesuffix(".").split("; ")
        for group, row in zip(MENTIONS, rows)
    }


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def digits(text):
    return re.sub(r"\D", "", text)


def luhn_checksum(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits(number)[::-1])
        )
        % 10
    )


def test_replaces_all_pii_and_preserves_other_text(rows, new):
    assert all(
        before != after
        for group in MENTIONS
        for before, after in zip(MENTIONS[group], new[group], strict=True)
    )
    assert [(row.text, row.n_entities) for row in rows[len(MENTIONS) :]] == [
        (text, 0) for text in NON_PII_TEXTS
    ]
    assert rows[6].entity_kinds == ["iban", "secret", "ssn"] and rows[6].n_entities == 3


def test_preserves_formats_and_checksums(new):
    for group in ("emails", "phones", "cards", "addresses", "others"):
        assert list(map(shape, new[group])) == list(map(shape, MENTIONS[group]))
    assert [(card[0], luhn_checksum(card)) for card in new["cards"]] == [
        ("4", 0),
        ("4", 0),
        ("4", 1),
        ("3", 0),
    ]
    assert [ipaddress.ip_address(address).version for address in new["addresses"]] == [
        4,
        6,
    ]
    iban = new["others"][1].replace(" ", "")
    assert (
        iban[:2] == "GB"
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )
    assert new["phones"][0].startswith("+1 (") and new["phones"][2].startswith("+44 ")


def test_preserves_name_gender_and_script(new):
    given_names = [
        name.split()[0]
        for name in (new["people"][0], new["people"][4], *new["scripts"][:3])
    ]
    keys = [
        ("Latin", "female"),
        ("Latin", "male"),
        ("Cyrillic", "female"),
        ("Cyrillic", "male"),
        ("Greek", "female"),
    ]
    assert all(name in GIVEN_NAMES[key].split() for name, key in zip(given_names, keys))
    feminine, masculine, greek = (name.split()[1] for name in new["scripts"][:3])
    assert (
        re.fullmatch("[А-Я][а-я]{3}ова", feminine)
        and feminine == masculine + "а"
        and re.fullmatch("[Α-Ω][α-ω]+ου", greek)
    )
    assert re.fullmatch(r"[а-я]{5}@[а-я]{6}\.рф", new["scripts"][3])


def test_entity_variants_share_one_surrogate_across_documents(new):
    given_name, family_name = new["people"][0].split()
    assert new["people"][1:4] == [f"Mr. {family_name}", family_name.upper(), given_name]
    assert new["elsewhere"] == [new["emails"][0], f"Mrs. {family_name}"]
    assert (
        new["emails"][1] == new["emails"][0].upper()
        and new["emails"][2] != new["emails"][0]
    )
    phones, cards = (list(map(digits, new[group])) for group in ("phones", "cards"))
    assert (
        phones[0][1:] == phones[1]
        and phones[2] == phones[3]
        and cards[0] == cards[1] != cards[2]
    )


def test_preserves_street_address_format_and_maps_mac_addresses_consistently(new):
    patterns = [
        r"\d{3} \w{3} \w{5} Street",
        r"\d\d, rue de la \w{5}",
        r"\w{8}straße \d\w",
        r"Calle del \w{6}, \d\d",
    ]
    assert all(map(re.fullmatch, patterns, new["streets"]))
    assert not re.search("Plumb|Zorbe|Pflaumen|Zorzal", " ".join(new["streets"]))
    assert list(map(shape, new["devices"])) == list(map(shape, MENTIONS["devices"]))
    assert new["devices"][0].upper() == new["devices"][1]


def test_detects_unlisted_names_from_introductions_or_email_addresses(spark):
    texts = [
        "My name is Zorla Quillby. Ask for Quillby.",
        "From: Zorla Quillby <zorla.quillby@example.com>",
        "Ich heiße Zorla.",
        "Меня зовут Зюля.",
        "From: Release Team <builds@example.com>",
        "My name is on the list. The Quillby Act.",
    ]
    introduction, email_header, german, russian, team_header, non_pii = (
        row.text
        for row in sorted(
            pseudonymize(frame(spark, list(enumerate(texts))), KEY).collect()
        )
    )
    given_name, family_name = re.fullmatch(
        r"My name is (\w+) (\w+)\. Ask for \2\.", introduction
    ).groups()
    assert (
        email_header.startswith(f"From: {given_name} {family_name} <")
        and german == f"Ich heiße {given_name}."
    )
    assert not re.search(
        "(?i)zorla|quillby|зюля", introduction + email_header + russian
    )
    assert re.fullmatch(r"Меня зовут [А-Я][а-я]{3}\.", russian)
    assert team_header.startswith("From: Release Team <") and non_pii == texts[-1]


def test_distinct_people_get_distinct_surrogates(spark):
    male_names = GIVEN_NAMES["Latin", "male"].split()
    stems = [
        "".join(letters)
        for letters in product("ЦЩЭЮЯЫЁЙ", "цщэюяыёйбв", "цщэюяыёйбвгджзклм")
    ]
    family_names = [
        f"Dr {stem}{suffix}"
        for stem in stems
        for suffix in ("ов", "ин", "юк", "як", "ых")
    ]
    docs = [
        (0, "John Quillfeather met " + ", ".join(male_names)),
        *enumerate(family_names, 1),
    ]
    first_text, *other_texts = (
        row.text for row in sorted(pseudonymize(frame(spark, docs), KEY).collect())
    )
    assert sorted(first_text.partition(" met ")[2].split(", ")) == sorted(male_names)
    assert len(set(other_texts)) == len(family_names)


def test_surrogates_are_unique_and_disjoint_from_inputs_in_small_value_spaces(spark):
    values = [
        ("ipv4", f"1.{a}.{b}.{c}")
        for a in range(10)
        for b in range(10)
        for c in range(10)
    ]
    values += [
        ("family_name", consonant + vowel)
        for consonant in "bcdfghjklmnprstvwz"
        for vowel in "aeiou"
    ]
    mapping, same_key_mapping, other_key_mapping = (
        dict(
            assign_surrogates(frame(spark, rows, "kind string, value string"), key)
            .drop("kind")
            .collect()
        )
        for rows, key in (
            (values, KEY),
            (values[::-1] * 2, KEY),
            (values[:3], b"another key"),
        )
    )
    assert (
        len(set(mapping.values())) == len(values)
        and not mapping.keys() & mapping.values()
    )
    assert (
        mapping == same_key_mapping and not mapping.items() & other_key_mapping.items()
    )


def test_pseudonymizes_rows_with_duplicate_or_null_ids(spark):
    docs = [
        (1, "a 192.0.2.1"),
        (1, "a 192.0.2.1"),
        (1, "b 192.0.2.2 192.0.2.1"),
        (None, "c 192.0.2.2"),
    ]
    a, a_duplicate, b, c = sorted(
        row.text.split() for row in pseudonymize(frame(spark, docs), KEY).collect()
    )
    assert (
        a == a_duplicate
        and b[1:] == [c[1], a[1]]
        and not {a[1], c[1]} & {"192.0.2.1", "192.0.2.2"}
    )


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_hmac_sha256_matches_standard_library(spark, key):
    digest = spark.range(1).select(hmac_sha256(key, lit("é"))).first()[0]
    assert digest == hmac.digest(key, "é".encode(), "sha256").hex()

import random

from tests.llm import brute_force
from tests.llm.samples import frame, edge_case_texts
from wickwork.llm.credentials import STRONG_KINDS, scan_secrets

# All credentials in this file are fake test data.
ACCESS_KEY_ID = "AKIA" + "TEST" * 4
SECRET_KEY = "Made/Up+Key" + "xY9" * 9 + "zz"


def collect_credential_matches(spark, texts, **options):
    rows = sorted(
        scan_secrets(frame(spark, list(enumerate(texts))), **options).collect()
    )
    return [
        [(kind, texts[i][start:end], linked) for kind, start, end, linked in spans]
        for i, spans in rows
    ]


def test_strong_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *"token API_key Passwd ſecret = 😀 AKIA TEST1234 00ff00ff .".split(),
        ": ",
        '"',
        " ",
        "\n\n",
    ]
    texts = (
        edge_case_texts()
        + ["".join(rng.choices(fragments, k=120)) for _ in range(300)]
        + ["a" * 300_000, "token=" * 20_000]
    )
    rows = sorted(scan_secrets(frame(spark, list(enumerate(texts)))).collect())
    actual = [
        [tuple(span[:3]) for span in row.spans if span.kind in STRONG_KINDS]
        for row in rows
    ]
    assert actual == list(map(brute_force.strong_secrets, texts))
    assert {span[0] for spans in actual for span in spans} == set(STRONG_KINDS)


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark):
    texts = [
        '😀 "API_key": "made-up-1234"',
        "password = made-up-123",
        "user=ann password=made-up-1234",
    ]
    assert collect_credential_matches(spark, texts) == [
        [("assign", 'API_key": "made-up-1234', False)],
        [],
        [("user", "ann", True), ("assign", "password=made-up-1234", True)],
    ]


def test_weak_candidates_require_complementary_match_in_same_scope(spark):
    def make_linked_matches(**values_by_kind):
        return [(kind, value, True) for kind, value in values_by_kind.items()]

    cases = {
        f"id {ACCESS_KEY_ID}\nkey {SECRET_KEY}": make_linked_matches(
            access=ACCESS_KEY_ID, secret_key=SECRET_KEY
        ),
        f"{SECRET_KEY} {SECRET_KEY}": [],
        f"{ACCESS_KEY_ID}\n \n{SECRET_KEY}": [("access", ACCESS_KEY_ID, False)],
        "[one]\nuser = ann\n[two]\npwd = pa55!": [],
        "pwd: 'pa55!', User: ann": make_linked_matches(password="pa55!", user="ann"),
        "user=ann host=db.test see https://docs.test/page": [],
        "pg://ann:pa55!@db.test:5432/app": make_linked_matches(
            user="ann", password="pa55!", endpoint="db.test:5432"
        ),
        "endpoint = https://api.test\ntoken = made-up-token": make_linked_matches(
            endpoint="api.test", assign="token = made-up-token"
        ),
    }
    assert collect_credential_matches(spark, list(cases)) == list(cases.values())


def test_max_link_distance_is_exact_across_bin_boundaries(spark):
    cases = [
        (offset, gap) for offset in range(0, 130, 7) for gap in (1, 119, 120, 121, 300)
    ]
    matches = collect_credential_matches(
        spark,
        [
            f"{' ' * offset}{ACCESS_KEY_ID}{' ' * gap}{SECRET_KEY}"
            for offset, gap in cases
        ],
        reach=120,
    )
    assert [len(spans) for spans in matches] == [
        2 if gap <= 120 else 1 for _, gap in cases
    ]


def test_rows_with_duplicate_ids_are_not_linked(spark):
    docs = [
        (1, "user = ann"),
        (1, "           pwd = pa55!"),
        (None, ACCESS_KEY_ID),
        (None, ACCESS_KEY_ID),
    ]
    assert sorted(
        len(row.spans) for row in scan_secrets(frame(spark, docs)).collect()
    ) == [0, 0, 1, 1]

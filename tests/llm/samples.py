"""Helpers for generating small synthetic test corpora."""

import random

import pyarrow as pa

SYLLABLES = "ka lo mi nu pe ra so ti vu ze é ñ".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "doc",
    "path",
    "slot",
    "words",
    "count",
    "size",
    "spans",
    "kept",
    "shard",
    "_salt",
    "a.b",
]


def random_words(seed, length):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)]


def random_text(seed, length):
    return " ".join(random_words(seed, length))


def replace_random_words(words, seed, num_edits):
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return words


def frame(spark, rows, schema="doc_id long, text string", partitions=3):
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    table = pa.table(dict(zip(column_names, map(list, zip(*rows)))))
    return spark.createDataFrame(table, schema).repartition(partitions)


def edge_case_texts():
    """Return null, empty, blank, very short, irregularly spaced, repetitive and very long texts."""
    return [
        None,
        "",
        " \t\n\r\x0b\x0c ",
        "one",
        "ONE two",
        "\none\ttwo \n",
        "no break em\x1cfile\x85next 😀 İstanbul ß",
        "la " * 700,
        "ab cd ef\n" * 40,
        random_text("long", 150_000),
    ]

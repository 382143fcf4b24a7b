"""Assign a unique surrogate to each entity in a corpus and substitute it for every mention.

Uses only built-in expressions and joins. Only mentions are shuffled, unless there are too many to broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from wickwork.functions.evaluation import evaluate_once
from wickwork.llm.documents import (
    pack_rows,
    row_key,
    checkpoint_to_storage,
    unpack_rows,
)
from wickwork.llm.pii.detection import (
    gendered_ending,
    classify_mention,
    mention_pattern,
    normalize_mention,
)
from wickwork.llm.pii.surrogates import (
    hmac_sha256,
    substitute_given_name,
    propose_surrogate,
    apply_mention_format,
)
from wickwork.operators.lookup import lookup

_MAX_ATTEMPTS = 40


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace names; street, email, IP and MAC addresses; phone, card, account and social security numbers; secrets.

    All mentions of an entity, across documents and formats, get the same surrogate, and different entities get
    different ones. Adds ``n_entities`` and ``entity_kinds``, overwriting any columns of those names. Texts without
    mentions, including null and empty texts, are unchanged. Each row is rewritten from its own text, regardless of its
    ``doc_id`` or any duplicate rows.

    Anyone with ``key`` can test guesses of the original values. The key is visible in query plans, and intermediate
    tables hold the original mentions, so treat event logs and the checkpoint directory as being as sensitive as the input.
    """
    matches = regexp_extract_all("text", mention_pattern(col("text")), 0)
    mentions = docs.select(row_key().alias("doc"), "text").select(
        "doc", posexplode(matches).alias("place", "mention")
    )
    mention, kind = col("mention"), col("kind")
    mentions = mentions.withColumn("kind", classify_mention(mention)).withColumn(
        "value", normalize_mention(mention, kind)
    )
    mentions = checkpoint_to_storage(mentions, "mentions")

    replacements = lookup(
        mentions, assign_surrogates(mentions, key), ["kind", "value"]
    ).select(
        "doc",
        struct(
            "place",
            "kind",
            apply_mention_format(mention, kind, col("surrogate")).alias("text"),
        ).alias("edit"),
    )
    edits = checkpoint_to_storage(
        replacements.groupBy("doc").agg(sort_array(collect_set("edit")).alias("edits")),
        "edits",
    )

    text = col("row.text")
    applied_edits = coalesce("edits", array())
    gaps = split(text, mention_pattern(text))
    segments = zip_with(
        gaps,
        col("edits.text"),
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    return unpack_rows(
        lookup(pack_rows(docs, doc=row_key()), edits, ["doc"], "left"),
        text=when(col("edits").isNull(), text).otherwise(concat_ws("", segments)),
        n_entities=size(applied_edits).cast("long"),
        entity_kinds=sort_array(array_distinct(applied_edits["kind"])),
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return the ``surrogate`` for each distinct ``kind`` and ``value``.

    Given names are permuted within their lists. Any other candidate is accepted only if it is neither an entity value
    in the corpus nor already assigned. When candidates collide, the entity that sorts first wins and the others retry.
    """
    if not key:
        raise ValueError("a key is required")
    kind, value = col("kind"), col("value")
    entities = checkpoint_to_storage(
        entities.select(kind, value).distinct(), "entities"
    )
    assigned = entities.filter(kind == "given_name").withColumn(
        "surrogate", substitute_given_name(key, value)
    )
    pending = entities.filter(kind != "given_name")
    for attempt in range(_MAX_ATTEMPTS):
        hashed = pending.withColumn(
            "digest",
            evaluate_once(hmac_sha256(key, concat_ws(":", kind, lit(attempt), value))),
        )
        surrogate = propose_surrogate(kind, value, col("digest"), lit(attempt)).alias(
            "surrogate"
        )
        candidates = checkpoint_to_storage(
            hashed.select(kind, value, surrogate), "proposals"
        )
        reserved = assigned.select("surrogate").union(entities.select(value))
        checked = checkpoint_to_storage(
            _check_collisions(candidates, reserved), "claims"
        )
        assigned = assigned.union(
            checked.filter("stands").select(kind, value, "surrogate")
        )
        pending = checked.filter("NOT stands").select(kind, value)
        if pending.isEmpty():
            return assigned
    raise RuntimeError(
        f"the corpus leaves no free surrogate for {pending.count()} entities"
    )


def _check_collisions(candidates: DataFrame, reserved: DataFrame) -> DataFrame:
    """Flag accepted candidates in ``stands``. Candidates are hash-derived, so each window partition stays small."""
    collisions = lookup(
        reserved, candidates.select("surrogate"), ["surrogate"], "left_semi"
    ).distinct()
    combined = candidates.unionByName(collisions, allowMissingColumns=True)
    rank = row_number().over(
        Window.partitionBy("surrogate").orderBy(asc_nulls_first("kind"), "value")
    )
    # A stem that itself ends in a gendered suffix would look like a shorter stem with that suffix restored.
    is_ambiguous = (col("kind") == "family_name") & (
        gendered_ending(col("surrogate")) != ""
    )
    return combined.withColumn("stands", (rank == 1) & ~is_ambiguous).filter(
        col("kind").isNotNull()
    )

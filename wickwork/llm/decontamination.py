"""Benchmark decontamination using spaced seeds.

A mask such as ``1101111`` hashes the tokens at its ones and ignores those at its zeros, so a seed tolerates
substitutions at the zeros. Document seeds are joined to benchmark seeds, and the windows around each hit are then
compared token by token (Kucherov, Noé and Roytberg, 2005).

Items built from the same template share seeds, and comparing each hit on such a *hot* seed with all of those items
would be quadratic. These hits are verified by a second join instead, on masks that span a whole window and ignore
only the substituted positions. Both strategies produce the same matches.

Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace. Null and empty
texts never match, on either side. Each row is evaluated on its own text, even if its ``doc_id`` is null or duplicated.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    from_json,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wickwork.llm.documents import (
    row_key,
    checkpoint_to_storage,
    text_or_empty,
    anti_join,
)
from wickwork.operators.lookup import lookup

# Kana and Han are written without spaces, so each of their characters is a token.
_CJK_RANGES = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"

# Texts are split into overlapping chunks so that no row has to hold every token of a long text.
_CHUNK_TOKENS = 256

# Maximum number of seed hashes (8 bytes each) to broadcast at once.
SEEDS_PER_PASS = 4_000_000

# A seed is hot (the "crowded" column) if it occurs in more than this many distinct benchmark contexts.
HOT_SEED_THRESHOLD = 64


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks guaranteed to hit every ``window`` of tokens with at most ``substitutions`` mismatches.

    A benchmark item shorter than the window must match exactly and in full. Items with fewer than ``shortest_item``
    tokens are too short to indicate leakage and never match.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8

    def __post_init__(self):
        if not self.masks or any(
            mask.strip("01") or mask[:1] + mask[-1:] != "11" for mask in self.masks
        ):
            raise ValueError(
                "masks must consist of zeros and ones, and begin and end with a one"
            )
        if not self.shortest_span <= self.shortest_item <= self.window:
            raise ValueError(
                "shortest_item must lie between the length of the shortest mask and the window"
            )
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(self._survives(mask, set(mismatches)) for mask in self.masks):
                raise ValueError(
                    f"no mask hits a window with substitutions at {mismatches}"
                )

    @property
    def shortest_span(self) -> int:
        return min(map(len, self.masks))

    @property
    def window_masks(self) -> list[list[int]]:
        """One mask for each way a window or a shorter item can match, with zeros at the substituted positions."""
        positions = range(self.window)
        mismatch_sets = (
            subset
            for count in range(self.substitutions + 1)
            for subset in combinations(positions, count)
        )
        exact_masks = [[1] * width for width in range(self.shortest_item, self.window)]
        return exact_masks + [
            [int(pos not in mismatches) for pos in positions]
            for mismatches in mismatch_sets
        ]

    def _survives(self, mask: str, mismatches: set[int]) -> bool:
        shifts = range(self.window - len(mask) + 1)
        return any(
            mismatches.isdisjoint(shift + pos for pos in _set_bit_positions(mask))
            for shift in shifts
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    seeds_per_pass: int = SEEDS_PER_PASS,
    hot_threshold: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Return one row per document window that matches a window of a benchmark item (``item_id``, ``text``).

    The output has ``doc`` (its ``doc_id`` and ``text_hash``), the window's ``start`` and ``end`` token offsets, the
    minimum ``substitutions`` over its matches, and the smallest ``item_id`` (nulls first) with that minimum. Only seed
    hits are shuffled, never the corpus. The corpus is scanned once per ``seeds_per_pass`` distinct benchmark seeds.
    Neither ``seeds_per_pass`` nor ``hot_threshold`` affects the result.
    """
    items = _trim_to_context(
        _generate_seeds(
            benchmark.select(struct("item_id").alias("owner"), "text"), family
        ),
        family,
    )
    by_context = items.groupBy(
        "seed", "context", "lead", least("n_tokens", lit(family.window)).alias("width")
    )
    item_seeds = checkpoint_to_storage(
        by_context.agg(F.min("owner").alias("item")), "item-seeds"
    )
    distinct_seeds = checkpoint_to_storage(
        item_seeds.groupBy("seed").agg((F.count("*") > hot_threshold).alias("crowded")),
        "wanted-seeds",
    )
    n_seeds, n_hot_seeds = distinct_seeds.select(
        F.count("*"), count_if("crowded")
    ).first()
    n_passes = max(math.ceil(n_seeds / seeds_per_pass), 1)
    doc_seeds = _generate_seeds(docs.select(row_key().alias("owner"), "text"), family)

    def find_hits(pass_idx: int) -> DataFrame:
        hits = doc_seeds.join(
            broadcast(distinct_seeds.filter(pmod("seed", lit(n_passes)) == pass_idx)),
            "seed",
        )
        return checkpoint_to_storage(_trim_to_context(hits, family), "seed-hits")

    hits = reduce(DataFrame.union, map(find_hits, range(n_passes)))
    matches = _verify_by_comparison(hits.filter("NOT crowded"), item_seeds, family)
    if n_hot_seeds:
        hot_item_seeds = lookup(
            item_seeds, distinct_seeds.filter("crowded"), ["seed"], "left_semi"
        )
        matches = matches.unionByName(
            _verify_by_masks(hits.filter("crowded"), hot_item_seeds, family)
        )
    by_window = matches.groupBy(col("owner").alias("doc"), "start", "end")
    best_matches = by_window.agg(
        F.min(struct("substitutions", "item.item_id")).alias("closest")
    )
    return best_matches.select("doc", "start", "end", "closest.*")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag and match counts.

    ``n_windows`` counts the matching windows, and ``n_items`` the distinct items that are their best matches.
    """
    counts = (
        count_distinct(struct("item_id")).alias("n_items"),
        count_distinct("start").alias("n_windows"),
    )
    match_counts = checkpoint_to_storage(
        find_overlaps(docs, benchmark, family).groupBy("doc").agg(*counts),
        "contaminated",
    )
    return lookup(
        docs.select(row_key().alias("doc")), match_counts, ["doc"], "left"
    ).select(
        "doc.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *(coalesce(name, lit(0)).alias(name) for name in ("n_items", "n_windows")),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving the input columns."""
    contaminated_keys = find_overlaps(docs, benchmark, family).select("doc").distinct()
    return anti_join(
        docs, row_key(), checkpoint_to_storage(contaminated_keys, "contaminated")
    )


def _generate_seeds(texts: DataFrame, family: SeedFamily) -> DataFrame:
    """Generate one seed per mask and position (``at``) in each chunk of ``tokens``, which starts at ``offset``."""
    tokens = transform(
        regexp_extract_all(lower(text_or_empty()), lit(_TOKEN_PATTERN), 0),
        lambda token: xxhash64(token),
    )
    n_tokens = size("all_tokens")

    def build_chunk(offset: Column) -> Column:
        chunk_tokens = F.slice(
            "all_tokens", offset + 1, _CHUNK_TOKENS + family.window - 1
        )
        return struct(
            n_tokens.alias("n_tokens"),
            offset.alias("offset"),
            chunk_tokens.alias("tokens"),
        )

    def hash_seed(mask: str) -> Column:
        seed_tokens = (
            col("tokens")[col("at") + pos] for pos in _set_bit_positions(mask)
        )
        return when(
            col("at") + len(mask) <= size("tokens"),
            xxhash64(lit(int(mask, 2)), *seed_tokens),
        )

    offsets = sequence(lit(0), n_tokens - family.shortest_item, lit(_CHUNK_TOKENS))
    return (
        texts.select("owner", tokens.alias("all_tokens"))
        .select(
            "owner",
            inline(
                when(n_tokens >= family.shortest_item, transform(offsets, build_chunk))
            ),
        )
        .withColumn(
            "at", explode(sequence(lit(0), size("tokens") - family.shortest_span))
        )
        .withColumn("seed", explode(array(*map(hash_seed, family.masks))))
        .filter(col("seed").isNotNull())
    )


def _trim_to_context(seeds: DataFrame, family: SeedFamily) -> DataFrame:
    """Trim each chunk to the ``context`` that windows around the seed can cover, starting ``lead`` tokens before it."""
    lead = least("at", lit(family.window - family.shortest_span))
    context = F.slice("tokens", col("at") - lead + 1, lead + family.window)
    with_context = seeds.withColumns(
        {"position": col("offset") + col("at"), "lead": lead, "context": context}
    )
    return with_context.drop("tokens", "offset", "at")


def _verify_by_comparison(
    hits: DataFrame, item_seeds: DataFrame, family: SeedFamily
) -> DataFrame:
    """Verify each hit by comparing it with every benchmark context that has the same seed."""
    item_contexts = item_seeds.withColumnsRenamed(
        {"context": "item_context", "lead": "item_lead"}
    )
    return lookup(hits, item_contexts, ["seed"]).select(
        "owner", "item", inline(_matching_windows(family))
    )


def _verify_by_masks(
    hits: DataFrame, item_seeds: DataFrame, family: SeedFamily
) -> DataFrame:
    """Verify hits by joining on keys for all ``window_masks``. The cost per hit is independent of the item count."""
    item_windows = _build_masked_window_keys(
        item_seeds, family, "item", "width"
    ).filter(size("mask") == col("width"))
    item_keys = checkpoint_to_storage(
        item_windows.groupBy("key").agg(F.min("item").alias("item")), "item-windows"
    )
    doc_windows = _build_masked_window_keys(
        hits, family, "owner", (col("position") - col("back")).alias("start")
    )
    end = col("start") + size("mask")
    substitutions = size(array_remove("mask", 1))
    matches = lookup(
        doc_windows.withColumns({"end": end, "substitutions": substitutions}),
        item_keys,
        ["key"],
    )
    return matches.select("owner", "item", "start", "end", "substitutions")


def _build_masked_window_keys(
    seeds: DataFrame, family: SeedFamily, *keep_cols: Column | str
) -> DataFrame:
    """Build a join ``key`` per ``mask`` for every distinct window that starts ``back`` tokens before a seed."""
    tokens = F.slice("context", col("lead") - col("back") + 1, family.window).alias(
        "tokens"
    )
    windows = (
        seeds.withColumn("back", explode(sequence(lit(0), "lead")))
        .select(*keep_cols, tokens)
        .distinct()
    )
    masks = from_json(lit(str(family.window_masks)), "array<array<int>>")
    with_masks = windows.withColumn("mask", explode(masks)).filter(
        size("mask") <= size("tokens")
    )
    return with_masks.withColumn(
        "key", xxhash64(transform("mask", lambda bit, pos: bit * col("tokens")[pos]))
    )


def _matching_windows(family: SeedFamily) -> Column:
    """Slide a window backward from a hit over both contexts and return the windows within the substitution limit."""
    width = col("width")

    def compare_window(shift: Column) -> Column:
        doc_tokens = F.slice("context", col("lead") - shift + 1, width)
        item_tokens = F.slice("item_context", col("item_lead") - shift + 1, width)
        n_equal = size(
            F.filter(
                zip_with(doc_tokens, item_tokens, lambda x, y: x == y),
                lambda is_equal: is_equal,
            )
        )
        is_full = (size(doc_tokens) == width) & (size(item_tokens) == width)
        start = col("position") - shift
        return struct(
            start.alias("start"),
            (start + width).alias("end"),
            when(is_full, width - n_equal).alias("substitutions"),
        )

    max_substitutions = when(width == family.window, family.substitutions).otherwise(0)
    windows = transform(sequence(lit(0), least("lead", "item_lead")), compare_window)
    return F.filter(
        windows, lambda window: window["substitutions"] <= max_substitutions
    )

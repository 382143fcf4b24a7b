"""Secret scanning with multipart credential linking.

Many credentials have several parts: an identifier, a secret and an endpoint. Parts with a distinctive format are
always reported. Others, such as a user name, a short password or a URL, are common in ordinary text; these *weak*
candidates are reported only if an interval join finds a complementary part nearby in the same scope. Blank lines,
``[section]`` headers and ``---`` lines end a scope.

Positions are zero-based code point offsets with an exclusive end. Null text is treated as empty. Each row is scanned
independently and produces one result, even if the row or its ``doc_id`` is duplicated. Results never contain secrets.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from wickwork.llm.documents import select_id_and_text, checkpoint_to_storage

MAX_LINK_DISTANCE = 400


class Detector(NamedTuple):
    """A regex detector for one kind of credential part.

    A part is the last captured group of a leftmost non-overlapping match, if it has at least ``min_length`` characters.
    With ``whole_match``, the same length check applies but the part spans the entire match, such as a key and its
    value. ``hint`` is a prefilter regex that matches wherever a part could and needs no backtracking.
    """

    kind: str
    weak: bool
    hint: str
    pattern: str
    min_length: int = 1
    whole_match: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_PASSWORD_NAMES = "(?i:password|passwd|passphrase|pwd|secret)"
_USER_NAMES = "(?i:user|username|user_?id|uid|login|client_?id|account_?name)"
_HOST_NAMES = "(?i:host|hostname|server|endpoint)"
_VALUE = r"""[^\s"',;<>{}$][^\s"',;]{0,127}"""
_USER_IN_URL = r"[^\s:/@]{1,128}"
_PASSWORD_IN_URL = r"[^\s/@]{1,128}"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]{0,251}[A-Za-z0-9])?(?::[0-9]{1,5})?"
_BASE64 = "[A-Za-z0-9+/]"

# Spans that start at the same offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        False,
        _SECRET_NAMES + _ASSIGNMENT,
        f"{_SECRET_NAMES}{_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        12,
        whole_match=True,
    ),
    Detector("access", False, "AKIA", "(AKIA[A-Z0-9]+)", 18),
    Detector("hex", False, "[0-9a-f]{16}", "([0-9a-f]{16,})"),
    Detector(
        "secret_key",
        True,
        f"{_BASE64}{{40}}",
        f"(?<!{_BASE64})(?={_BASE64}{{0,39}}[A-Z])(?={_BASE64}{{0,39}}[a-z])({_BASE64}{{40}})(?!{_BASE64})",
    ),
    Detector(
        "password",
        True,
        f"{_PASSWORD_NAMES}{_ASSIGNMENT}|://",
        f"{_PASSWORD_NAMES}{_ASSIGNMENT}({_VALUE})|://{_USER_IN_URL}:({_PASSWORD_IN_URL})@",
        4,
    ),
    Detector(
        "user",
        True,
        f"{_USER_NAMES}{_ASSIGNMENT}|://",
        f"{_USER_NAMES}{_ASSIGNMENT}({_VALUE})|://({_USER_IN_URL}):{_PASSWORD_IN_URL}@",
    ),
    Detector(
        "endpoint",
        True,
        f"{_HOST_NAMES}{_ASSIGNMENT}|://",
        f"(?:{_HOST_NAMES}{_ASSIGNMENT}(?![a-z+:]{{1,24}}://)|://(?:{_PASSWORD_IN_URL}@)?)({_HOST})",
    ),
)
KINDS = [detector.kind for detector in DETECTORS]
STRONG_KINDS = [detector.kind for detector in DETECTORS if not detector.weak]

# Maps each identifier or endpoint kind to the kinds of secret it can be linked with.
COMPLEMENTARY_KINDS = {
    "access": ("secret_key", "assign", "password"),
    "user": ("secret_key", "assign", "password"),
    "endpoint": ("assign", "password", "access"),
}

_SCOPE_END = r"\n[ \t\r]*(?=\n|\[[^\]\n]{1,80}\][ \t\r]*\n|---)"
_PART_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("scope", pa.int64()),
    ]
)
_SCAN_SCHEMA = "doc_id long, parts array<struct<kind: string, start: long, end: long, scope: long>>"


def scan_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, with fields ``kind``, ``start``, ``end`` and ``linked``.

    Two parts are linked if they have complementary kinds, share a scope, do not overlap, and are at most ``reach``
    characters apart. Spans are sorted by start offset, then by kind in ``DETECTORS`` order.
    """
    if reach < 0:
        raise ValueError(f"reach must not be negative, got {reach}")
    scanned = select_id_and_text(docs).mapInArrow(_find_parts, _SCAN_SCHEMA)
    scanned = checkpoint_to_storage(
        scanned.withColumn("row", monotonically_increasing_id()), "credential-parts"
    )
    parts = scanned.select("row", inline("parts"))
    strong_parts = parts.filter(col("kind").isin(STRONG_KINDS)).withColumn(
        "linked", lit(False)
    )
    findings = strong_parts.unionByName(
        _find_linked_parts(parts, reach).withColumn("linked", lit(True))
    )
    spans = (
        findings.repartition("row")
        .groupBy("row", "kind", "start", "end")
        .agg(F.max("linked").alias("linked"))
    )
    span = struct("kind", "start", "end", "linked").alias("span")
    sorted_spans = sort_array(
        collect_list(struct("start", array_position(lit(KINDS), col("kind")), span))
    )
    spans_by_row = spans.groupBy("row").agg(sorted_spans["span"].alias("spans"))
    return scanned.join(spans_by_row, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _find_linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the parts linked to another part. The interval join runs as an equi-join on bins of few parts each."""

    def explode_bins(margin: int) -> Column:
        first_bin, last_bin = (
            floor(offset / max(reach, 100))
            for offset in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(first_bin, last_bin))

    left = parts.withColumn("bin", explode_bins(reach)).alias("ours")
    right = parts.withColumn("bin", explode_bins(0)).alias("theirs")
    kind_pairs = [
        (kind, complement)
        for kind, complements in COMPLEMENTARY_KINDS.items()
        for complement in complements
    ]
    symmetric_pairs = [
        " ".join(ordered_pair)
        for pair in kind_pairs
        for ordered_pair in (pair, pair[::-1])
    ]
    is_complementary = concat_ws(" ", "ours.kind", "theirs.kind").isin(symmetric_pairs)
    gap = greatest(
        col("ours.start") - col("theirs.end"), col("theirs.start") - col("ours.end")
    )
    key_conditions = [
        col(f"ours.{name}") == col(f"theirs.{name}") for name in ("row", "scope", "bin")
    ]
    return left.join(
        right, [*key_conditions, is_complementary, gap.between(0, reach)], "left_semi"
    ).drop("bin")


def _find_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        detectors_by_row = defaultdict(list)
        for detector in DETECTORS:
            matches_hint = pc.match_substring_regex(
                batch["text"], detector.hint
            ).to_numpy(zero_copy_only=False)
            for row in np.flatnonzero(matches_hint).tolist():
                detectors_by_row[row].append(detector)
        parts_by_row = {
            row: _find_parts_in_text(batch["text"][row].as_py(), detectors)
            for row, detectors in detectors_by_row.items()
        }
        parts = [parts_by_row.get(row, []) for row in range(len(batch))]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "parts": pa.array(parts, pa.list_(_PART_TYPE))}
        )


def _find_parts_in_text(
    text: str, detectors: Iterable[Detector]
) -> list[tuple[str, int, int, int]]:
    """Find credential parts in a text, skipping weak candidates whose exact value span an earlier detector found."""
    scope_ends = [match.start() for match in re.finditer(_SCOPE_END, text)]
    parts, seen_spans = [], set()
    for detector in detectors:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value_span = match.span(match.lastindex)
            if len(match[match.lastindex]) >= detector.min_length and not (
                detector.weak and value_span in seen_spans
            ):
                start, end = match.span() if detector.whole_match else value_span
                parts.append(
                    (detector.kind, start, end, bisect_right(scope_ends, start))
                )
                seen_spans.add(value_span)
    return parts

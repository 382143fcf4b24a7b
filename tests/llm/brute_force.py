"""Brute-force reference implementations of the operators in pure Python."""

import math
import re
from collections import Counter
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return words((text or "").encode().lower().decode())


def windows(tokens, width):
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated = {
        start + i
        for start, trigram in enumerate(windows(tokens, 3))
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def deduplicate_substrings(docs, width):
    """Map each document ID to the words left after removing every window that already occurred in the corpus."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(docs):
        tokens, duplicate_positions = words(text), set()
        for start, window in enumerate(windows(tokens, width)):
            if window in seen:
                duplicate_positions.update(range(start, start + width))
            seen.add(window)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(tokens)
            if position not in duplicate_positions
        ]
    return deduplicated


def find_duplicate_components(docs, width, threshold_pct):
    """Return (document ID, shingle count, smallest ID in its component, whether the two IDs match) rows."""
    tokens = {doc_id: lowercase_words(text) for doc_id, text in docs}
    shingles = {
        doc_id: set(windows(seq, min(width, len(seq)))) if seq else set()
        for doc_id, seq in tokens.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in components.items()
    ]


def find_benchmark_overlaps(docs, items, config):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    overlaps = {}
    for item_id, item in items:
        width = min(config.window, len(tokenize(item)))
        max_substitutions = config.substitutions if width == config.window else 0
        for item_ngram in (
            windows(tokenize(item), width) if width >= config.shortest_item else ()
        ):
            for doc_id, text in docs:
                for start, doc_ngram in enumerate(windows(tokenize(text), width)):
                    substitutions = sum(map(str.__ne__, doc_ngram, item_ngram))
                    if substitutions <= overlaps.get(
                        key := (doc_id, item_id, start, start + width),
                        max_substitutions,
                    ):
                        overlaps[key] = substitutions
    return [(*key, substitutions) for key, substitutions in overlaps.items()]


def language_model_scores(docs, smoothing):
    """Score (ID, text, training flag) rows with a smoothed n-gram model. None marks the start and end of each text."""
    tokenized_docs = [
        (doc_id, [None, *lowercase_words(text), None], is_training)
        for doc_id, text, is_training in docs
    ]

    def ngrams_ending_at(tokens, end):
        return [
            tuple(tokens[start : end + 1])
            for start in range(end, max(end - smoothing.order, -1), -1)
        ]

    training = [tokens for _, tokens, is_training in tokenized_docs if is_training]
    ngrams = [
        ngram
        for tokens in training
        for end in range(1, len(tokens))
        for ngram in ngrams_ending_at(tokens, end)
    ]
    counts = Counter(ngrams)
    context_counts = Counter(ngram[:-1] for ngram in ngrams)
    total = context_counts[()] + smoothing.added * (
        sum(len(ngram) == 1 for ngram in counts) + 1
    )
    rows = []
    for doc_id, tokens, is_training in tokenized_docs:
        in_vocab_count, base_score, score = 0, 0.0, 0.0
        for end in range(1, len(tokens)):
            unigram, *higher_order = ngrams_ending_at(tokens, end)
            probability = (counts[unigram] + smoothing.added) / total
            in_vocab_count = in_vocab_count + (counts[unigram] > 0)
            base_score = base_score + math.log10(probability)
            for ngram in higher_order:
                if context_count := context_counts[ngram[:-1]]:
                    prior_mass = smoothing.strength * context_count**smoothing.growth
                    probability = (counts[ngram] + prior_mass * probability) / (
                        context_count + prior_mass
                    )
            score += math.log10(probability)
        rows.append(
            (
                doc_id,
                not is_training,
                len(tokens) - 1,
                in_vocab_count,
                context_counts[()],
                base_score,
                score,
            )
        )
    return rows


def strong_secrets(text):
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", f"(?ai){assign}", 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])

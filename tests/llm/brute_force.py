"""Pure-Python reference implementations of the operators, for small inputs."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_groups(texts, width, threshold):
    """Map each ID to its shingle count and the smallest ID in its connected component."""
    sets = {key: shingles(text, width) for key, text in texts.items()}
    parents = {key: key for key in texts}

    def find_root(key):
        while parents[key] != key:
            key = parents[key]
        return key

    for a, b in combinations(sets, 2):
        n_common = len(sets[a] & sets[b])
        if n_common and Fraction(
            n_common, len(sets[a]) + len(sets[b]) - n_common
        ) >= Fraction(str(threshold)):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    return {key: (len(sets[key]), find_root(key)) for key in texts}


def contiguous_ranges(positions):
    """Collapse a set of integers into maximal half-open ranges."""
    starts, ends = (
        sorted(pos for pos in positions if pos + offset not in positions)
        for offset in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends)]


def remove_repeats(texts, window):
    """Deduplicate byte windows, mapping each ID to its original size in bytes, removed spans and remaining bytes."""
    seen, results = set(), {}
    for key in sorted(texts):
        data, removed = (texts[key] or "").encode(), set()
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed.update(range(start, start + window))
            seen.add(data[start : start + window])
        results[key] = (
            len(data),
            contiguous_ranges(removed),
            bytes(byte for pos, byte in enumerate(data) if pos not in removed),
        )
    return results


def benchmark_overlap(text, items, window):
    """Return the word count, the matched word spans and the IDs of the matching benchmark items."""

    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    ngram_index = {}
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(window, len(item_words))
        patterns = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        if width not in ngram_index:
            ngram_index[width] = defaultdict(list)
            for start in range(len(words) - width + 1):
                ngram_index[width][tuple(words[start : start + width])].append(start)
        for pattern in patterns & ngram_index[width].keys():
            matched_positions.update(
                start + offset
                for start in ngram_index[width][pattern]
                for offset in range(width)
            )
            matched_ids.add(item_id)
    return (
        len(words),
        contiguous_ranges(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


def text_statistics(text):
    """Return the counts of words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_basic_secrets(text):
    """Return ``(kind, start, stop)`` for every secret assignment, access key and long hex string."""
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, stop) for start, _, kind, stop in sorted(findings)]

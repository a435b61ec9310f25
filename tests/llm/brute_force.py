"""Brute-force reference implementations of the corpus operators, for small inputs given as ``{doc_id: text}``."""

import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
Texts = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def dedup_keep_masks(
    sequences: dict[int, tuple | bytes], window: int
) -> dict[int, list[bool]]:
    """Return a keep mask per sequence, with False for elements in a window that duplicates an earlier one."""
    seen, masks = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        masks[doc_id] = [True] * len(sequence)
        for start in range(len(sequence) - window + 1):
            ngram = sequence[start : start + window]
            if ngram in seen:
                masks[doc_id][start : start + window] = [False] * window
            seen.add(ngram)
    return masks


def phrases_removed(texts: Texts, window: int) -> dict[int, tuple]:
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(mask),
            mask.count(False),
            " ".join(word for word, keep in zip(words[doc_id], mask) if keep),
        )
        for doc_id, mask in dedup_keep_masks(words, window).items()
    }


def bytes_removed(texts: Texts, window: int) -> dict[int, tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(mask),
            mask.count(False),
            sum(
                previous and not current
                for previous, current in zip([True, *mask], mask)
            ),
            bytes(byte for byte, keep in zip(encoded[doc_id], mask) if keep),
        )
        for doc_id, mask in dedup_keep_masks(encoded, window).items()
    }


def near_duplicate_components(texts: Texts, threshold_pct: int) -> dict[int, tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = split_words(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (left, right), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * overlap
            >= threshold_pct * (len(shingles[left]) + len(shingles[right]) - overlap)
            and left not in groups[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def text_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def benchmark_hits(
    texts: Texts, items: list[tuple], window: int = 10
) -> dict[int, tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, items_by_ngram))
    results = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(items_by_ngram[words[start : start + length]])
        results[doc_id] = (
            len(words),
            sorted(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def find_pii_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        return (
            sum(reversed_digits[::2])
            + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])

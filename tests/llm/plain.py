"""Pure-Python reference implementations used to verify the corpus operators."""

from collections import Counter
from itertools import combinations

from tests.llm.corpus import split_words


def reference_tokenize(text):
    return [*split_words(text, lower=True), None]


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def shingles(text, width=5):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_duplicate_groups(texts):
    shingle_sets = list(map(shingles, texts))
    groups = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            low, high = sorted([groups[left_id], groups[right_id]])
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, groups.count(group))
        for doc_id, group in enumerate(groups)
    ]


def reference_similar_pairs(texts):
    shingle_sets = {texts.index(text): shingles(text) for text in texts}
    return [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]

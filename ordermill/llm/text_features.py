"""Surface features for text quality filtering, applicable to any language with space-separated words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.arrays import (
    TextSegments,
    combine,
    find_run_starts,
    compute_window_hashes,
)

# Each pattern defines a feature: the fraction of words that match it.
_WORD_PATTERNS = {
    "upper_case_words": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised_words": r"^\p{Lu}",
    "words_without_letters": r"^\PL*$",
    "words_with_digits": r"\pN",
    "words_with_symbols": r"""[^\pL\pM\pN.,;:!?'"()-]""",
    "words_with_mark_runs": r"[^\pL\pM\pN]{2}",
    "sentence_ends": r"[.!?]$",
}
FEATURES = (
    "log_words",
    "mean_word_length",
    "short_words",
    *_WORD_PATTERNS,
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "top_word",
    "log_words_per_line",
    "repeated_lines",
    "unfinished_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, computed over the full text. Texts with no words get all zeros."""
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    word_text_idx = words.owners()
    line_text_idx = lines.owners()
    n_words = np.maximum(words.counts(), 1)
    n_lines = np.maximum(lines.counts(), 1)
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_text_idx, values, len(texts)) / n_words

    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[codes]
    repeats_previous = np.zeros(len(codes), bool)
    repeats_previous[1:] = (codes[1:] == codes[:-1]) & (
        word_text_idx[1:] == word_text_idx[:-1]
    )
    word_repeats, max_repeats = _count_repeats(word_text_idx, codes, len(texts))
    trigram_starts = words.window_starts(3)
    trigram_codes = (
        compute_window_hashes(combine(codes.astype(np.uint64), 1), 3)[trigram_starts]
        >> 32
    )
    line_codes = lines.values.dictionary_encode().indices.to_numpy()
    features = {
        "log_words": np.log1p(words.counts()),
        "mean_word_length": mean_over_words(lengths),
        "short_words": mean_over_words(lengths <= 3),
        **{
            name: mean_over_words(_regex_mask(encoded.dictionary, pattern)[codes])
            for name, pattern in _WORD_PATTERNS.items()
        },
        "doubled_words": mean_over_words(repeats_previous),
        "repeated_words": word_repeats / n_words,
        "repeated_triples": _count_repeats(
            word_text_idx[trigram_starts], trigram_codes.astype(np.int64), len(texts)
        )[0]
        / n_words,
        "top_word": max_repeats / n_words,
        "log_words_per_line": np.log1p(words.counts() / n_lines),
        "repeated_lines": _count_repeats(line_text_idx, line_codes, len(texts))[0]
        / n_lines,
        "unfinished_lines": np.bincount(
            line_text_idx, ~_regex_mask(lines.values, r"[.!?:]\s*$"), len(texts)
        )
        / n_lines,
    }
    return (
        np.column_stack([features[name] for name in FEATURES])
        * (words.counts() > 0)[:, None]
    )


def _regex_mask(values: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(values, pattern).to_numpy(zero_copy_only=False)


def _count_repeats(
    text_idx: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats of 32-bit codes per text, returning the total and the count for the most frequent code."""
    keys = np.sort((text_idx << 32) + codes)
    run_starts = find_run_starts(keys)
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys[run_starts] >> 32, repeats)
    return np.bincount(keys[run_starts] >> 32, repeats, n_texts), max_repeats

"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

1. Recompression hashes the runs and pairs in every text, and its high-level symbols are counted corpus-wide.
2. A window that contains the context of a unique symbol cannot be a duplicate. The remaining candidate windows,
   whose interior symbols all repeat, are hashed in full and counted to confirm the duplicates.
3. The words covered by confirmed duplicate windows are removed.

The texts are shuffled once, and all three steps reuse the shuffle output. No step compares occurrences pairwise.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    TextSegments,
    combine,
    ranges_to_mask,
    list_array,
    find_run_starts,
    compute_window_hashes,
)
from ordermill.llm.census import (
    GROUP_BYTES,
    HashCounter,
    TextGroups,
    resolve_count_requests,
)
from ordermill.llm.corpus import documents, explode_copies, row_key
from ordermill.llm.recompression import build_high_level_symbols

_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, "
    "kept_text STRING, copies BIGINT"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Returns one row per input row: doc_id, n_words, n_removed, removed (half-open ranges of word positions) and
    kept_text (the remaining words, joined by single spaces). Duplicates are detected on the original input and every
    occurrence is removed, so no tie-breaking is needed. Nothing is removed from null, empty or short texts, long
    texts are not truncated, and repeated rows count as duplicates of each other. A null doc_id is passed through,
    and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    keyed_df = documents(docs).withColumn("key", row_key())
    groups = TextGroups(
        keyed_df, keyed_df.agg(F.sum(F.octet_length("text"))).first()[0], group_bytes
    )
    symbol_counter = HashCounter(buckets=ceil(groups.count / 4))
    window_counter = HashCounter(buckets=ceil(groups.count / 2), exact=True)
    symbol_counts = resolve_count_requests(
        symbol_counter,
        groups.apply(
            partial(_count_symbols, symbol_counter, window), symbol_counter.schema
        ),
    )
    candidates = groups.apply_with(
        symbol_counts,
        partial(_count_candidates, symbol_counter, window_counter, window),
        window_counter.schema,
    )
    deduped_df = groups.apply_with(
        resolve_count_requests(window_counter, candidates),
        partial(_remove_windows, window_counter, window),
        _RESULT_SCHEMA,
    )
    return explode_copies(deduped_df).drop("copy")


def _count_symbols(counter: HashCounter, window: int, texts: pa.Table) -> pa.Table:
    words = TextSegments.words(texts["text"])
    symbols = build_high_level_symbols(words.hashes(), window)
    return counter.requests(
        texts["group"][0].as_py(),
        symbols.name,
        _copies_by_word(texts, words)[symbols.start],
    )


def _count_candidates(
    symbol_counter: HashCounter,
    window_counter: HashCounter,
    window: int,
    texts: pa.Table,
    symbol_counts: pa.Table,
) -> pa.Table:
    words = TextSegments.words(texts["text"])
    word_hashes = words.hashes()
    symbols = build_high_level_symbols(word_hashes, window)
    unique_symbols = symbols.take(
        np.flatnonzero(symbol_counter.totals(symbol_counts, symbols.name) == 1)
    )
    is_unique_window = ranges_to_mask(
        np.maximum(unique_symbols.high - window, 0), unique_symbols.low + 1, len(words)
    )
    starts = words.window_starts(window)
    starts = starts[~is_unique_window[starts]]
    hashes1, hashes2 = _hash_windows(word_hashes, starts, window)
    return window_counter.requests(
        texts["group"][0].as_py(),
        hashes1,
        _copies_by_word(texts, words)[starts],
        hashes2,
    )


def _remove_windows(
    counter: HashCounter, window: int, texts: pa.Table, window_counts: pa.Table
) -> pa.Table:
    words = TextSegments.words(texts["text"])
    starts = words.window_starts(window)
    starts = starts[
        counter.totals(window_counts, *_hash_windows(words.hashes(), starts, window))
        > 1
    ]
    is_removed = ranges_to_mask(starts, starts + window, len(words))
    kept_words = words.where(~is_removed)
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_words": words.counts(),
            "n_removed": words.counts() - kept_words.counts(),
            "removed": _ranges(words, is_removed),
            "kept_text": kept_words.joined(),
            "copies": texts["copies"],
        }
    )


def _copies_by_word(texts: pa.Table, words: TextSegments) -> np.ndarray:
    return np.repeat(texts["copies"].to_numpy(), words.counts())


def _hash_windows(
    hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent 64-bit hashes for each window."""
    return (
        compute_window_hashes(hashes, window)[starts],
        compute_window_hashes(combine(hashes, 1), window)[starts],
    )


def _ranges(words: TextSegments, mask: np.ndarray) -> pa.ListArray:
    """Return each text's maximal ranges of words selected by ``mask``, relative to the text's first word."""
    text_idx = words.owners()
    boundaries = np.append(find_run_starts(2 * text_idx + mask), len(words))
    selected_runs = np.flatnonzero(mask[boundaries[:-1]])
    starts = boundaries[selected_runs]
    ends = boundaries[selected_runs + 1]
    text_offsets = words.offsets[text_idx[starts]]
    ranges = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return list_array(np.searchsorted(starts, words.offsets), ranges)

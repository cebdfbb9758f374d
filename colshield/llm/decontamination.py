"""Detect benchmark contamination in a training corpus, using only DataFrame functions.

The benchmark's word n-grams are hashed to 64 bits and broadcast, so the corpus scan probes them without a
shuffle. Only the matching candidates are then verified against the n-gram text. For a large benchmark the
hashes are broadcast as a Bloom filter, and the same verification removes its few false positives.
"""

import string
from collections.abc import Callable, Iterator
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.llm import bloom
from colshield.llm.corpus import (
    unpack_extra_columns,
    pack_extra_columns,
    text_key,
    join_result_column,
)
from colshield.operators.layout import union_all
from colshield.sources.storage import materialize

# All non-alphanumeric ASCII characters. The patterns enumerate them because Java regexes match individual
# characters with a lookup table, which is much faster than matching a range.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_LISTED = "".join(rf"\x{ord(separator):02X}" for separator in _SEPARATORS)
_WORD, _GAP = f"[^{_LISTED}]+", f"[{_LISTED}]*"

BROADCAST_WINDOWS = 1_000_000

_WORDS_PER_PIECE = 512
_OPENING_SLOTS = 1 << 20

Prefilter = Callable[[DataFrame, Column], DataFrame]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = 13,
    percent: float = 5,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """Flag the words in each document that are covered by an ``n``-word n-gram from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than ``n`` words counts as a single n-gram. Words
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Up to ``broadcast_windows``
    distinct n-grams are broadcast as hashes; larger sets use Bloom filters and give the same result. Each filter
    holds 33 million n-grams and requires one corpus scan.

    Returns the rows of ``docs`` with ``n_words``, ``n_hit``, ``hit_spans`` (half-open word ranges), ``item_ids``
    (sorted as strings) and ``contaminated`` (at least one match, covering at least ``percent`` of the words).
    Existing columns with these names are replaced. Null and empty texts in either input have no words. Long texts
    are never truncated. Each row is evaluated on its own text, even if its id is null or duplicated. Duplicate
    items count once, and an item with a null id flags words but is omitted from ``item_ids``. An empty benchmark
    leaves all rows clean, and empty ``docs`` return no rows.
    """
    matches_df = _findings(
        docs, _build_benchmark_ngrams(benchmark, n), n, broadcast_windows
    )
    word_counts_df = docs.withColumn("n_words", _word_count())
    match_info = F.col("hit_spans")
    n_hit = F.coalesce(match_info["n_hit"], F.lit(0))
    return join_result_column(word_counts_df, matches_df, "hit_spans").withColumns(
        {
            "n_hit": n_hit,
            "hit_spans": F.coalesce(match_info["spans"], F.array()),
            "item_ids": F.coalesce(match_info["item_ids"], F.array()),
            "contaminated": F.when(
                n_hit > 0, 100 * n_hit >= percent * F.col("n_words")
            ).otherwise(False),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, n: int = 13, percent: float = 5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    flagged_df = find_contamination(pack_extra_columns(docs), benchmark, n, percent)
    return unpack_extra_columns(flagged_df.filter(~F.col("contaminated")), docs.columns)


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = 13,
    percent: float | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, leaving everything else unchanged.

    Removing a span can form a new n-gram from the surrounding words, so edited texts are rescanned until no match
    remains. If ``percent`` is set, rows that :func:`find_contamination` flags as contaminated are dropped instead.
    If ``length_column`` exists in ``docs``, it is updated to the character count of each edited text.
    """
    windows = _build_benchmark_ngrams(benchmark, n)
    match_info = F.col("hit_spans")
    pending_df = pack_extra_columns(docs)
    clean_dfs = []
    while not clean_dfs or not pending_df.isEmpty():
        flagged_df = join_result_column(
            pending_df,
            _findings(pending_df, windows, n, BROADCAST_WINDOWS),
            "hit_spans",
        )
        matched_df = flagged_df.filter(match_info.isNotNull())
        if percent is not None and not clean_dfs:
            matched_df = matched_df.filter(
                100 * match_info["n_hit"] < percent * _word_count()
            )
        clean_dfs.append(flagged_df.filter(match_info.isNull()).drop("hit_spans"))
        pending_df = materialize(
            _remove_spans(matched_df, match_info["spans"]).drop("hit_spans")
        )

    unchanged_df, *edited_dfs = (
        unpack_extra_columns(df, docs.columns) for df in clean_dfs
    )
    if length_column in docs.columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        edited_dfs = [df.withColumn(length_column, length) for df in edited_dfs]
    return union_all([unchanged_df, *edited_dfs])


def _findings(
    docs: DataFrame, windows: DataFrame, n: int, broadcast_windows: int
) -> DataFrame:
    """Return a ``hit_spans`` struct (``n_hit``, ``spans``, ``item_ids``) per matched ``doc_id`` and ``text_key``."""
    if (n_windows := windows.count()) <= broadcast_windows:
        hashes_df = F.broadcast(windows.select("window_hash"))
        window_hash = F.col("window_hash")
        candidates_df = _find_candidate_ngrams(
            docs,
            windows,
            n,
            lambda rows, key: rows.join(hashes_df, key == window_hash, "left_semi"),
        )
    else:
        candidates_df = union_all(
            _bloom_filter_candidates(docs, windows, n, ceil(n_windows / bloom.CAPACITY))
        )
    verified_df = candidates_df.join(windows.select("phrase", "item_ids"), "phrase")
    hits_per_text_df = verified_df.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "length")).alias("hits"),
        F.collect_set("item_ids").alias("item_ids"),
    )
    positions = F.transform(
        "hits", lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1)
    )
    positions_df = hits_per_text_df.select(
        "doc_id", "text_key", "item_ids", _sorted_union(positions).alias("places")
    )
    summary = F.struct(
        F.size("places").cast("long").alias("n_hit"),
        _positions_to_spans(F.col("places")).alias("spans"),
        _sorted_union(F.col("item_ids")).alias("item_ids"),
    )
    return materialize(
        positions_df.select("doc_id", "text_key", summary.alias("hit_spans"))
    )


def _bloom_filter_candidates(
    docs: DataFrame, windows: DataFrame, n: int, n_filters: int
) -> Iterator[DataFrame]:
    """Yield the candidates for each Bloom filter, materializing each scan so executors need one filter at a time."""
    for filter_index in range(n_filters):
        shard_df = windows.filter(
            F.pmod(F.xxhash64("window_hash"), F.lit(n_filters)) == filter_index
        )
        yield materialize(
            _find_candidate_ngrams(
                docs,
                shard_df,
                n,
                bloom.BloomFilter(shard_df.select("window_hash")).screen,
            )
        )


def _remove_spans(rows: DataFrame, spans: Column) -> DataFrame:
    # Wrap the tokenization in a generator (explode) so it is evaluated once per row instead of once per span.
    tokenized_df = rows.withColumn(
        "pieces",
        F.explode(F.array(F.regexp_extract_all("text", F.lit(_WORD + _GAP), 0))),
    )
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size("pieces"))
    remaining_tokens = F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice("pieces", start + 1, end - start)
        )
    )
    cleaned_text = F.concat(
        F.regexp_extract("text", f"^{_GAP}", 0), F.array_join(remaining_tokens, "")
    )
    return tokenized_df.withColumn("text", cleaned_text).drop("pieces")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _word_count() -> Column:
    return F.regexp_count(_text_or_empty(), F.lit(_WORD)).cast("long")


def _words() -> Column:
    normalized = F.translate(
        _text_or_empty(),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _build_benchmark_ngrams(benchmark: DataFrame, n: int) -> DataFrame:
    """Materialize each distinct n-gram with its ``phrase``, ``length``, ``item_ids``, hash and first-word hash slot."""
    if n < 1:
        raise ValueError("n must be positive")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), _words().alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1)))
    ngram = F.slice("words", "start", n)
    windows = items_df.withColumn("start", F.explode(starts)).select(
        "item_id", ngram.alias("words")
    )
    return materialize(
        windows.groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(
            F.array_join("words", " ").alias("phrase"),
            F.size("words").alias("length"),
            F.xxhash64("words").alias("window_hash"),
            _hash_slot(F.col("words")[0]).alias("opening"),
            "item_ids",
        )
    )


def _hash_slot(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(_OPENING_SLOTS - 1)


def _find_candidate_ngrams(
    docs: DataFrame, windows: DataFrame, n: int, prefilter: Prefilter
) -> DataFrame:
    """Return the document n-grams whose hash passes ``prefilter``, without shuffling the documents.

    A word's hash slot gives the n-gram lengths that can start with it, so short items need no extra scan. Texts
    are scanned in overlapping chunks, which bounds the row size regardless of the physical plan.
    """
    lengths_by_slot_df = F.broadcast(
        windows.groupBy("opening").agg(F.collect_set("length").alias("lengths"))
    )
    key_columns = ["doc_id", "text_key"]
    tokenized_df = docs.select(
        "doc_id", text_key().alias("text_key"), _words().alias("words")
    )
    offsets = F.explode_outer(
        F.sequence(F.lit(0), F.size("words"), F.lit(_WORDS_PER_PIECE))
    )
    chunk = F.slice("words", F.col("offset") + 1, _WORDS_PER_PIECE + n - 1)
    chunks_df = tokenized_df.withColumn("offset", offsets).select(
        *key_columns, "offset", chunk.alias("piece")
    )
    positions_df = chunks_df.select(
        "*", F.posexplode(F.slice("piece", 1, _WORDS_PER_PIECE)).alias("place", "word")
    )
    ngram_starts_df = positions_df.join(
        lengths_by_slot_df, _hash_slot(F.col("word")) == F.col("opening")
    )
    ngram_starts_df = ngram_starts_df.withColumn("length", F.explode("lengths"))

    ngram = F.slice("piece", F.col("place") + 1, F.col("length"))
    in_bounds_df = ngram_starts_df.filter(
        F.col("place") + F.col("length") <= F.size("piece")
    )
    candidates_df = prefilter(in_bounds_df, F.xxhash64(ngram))
    start = (F.col("offset") + F.col("place")).alias("start")
    # The phrase must be non-nullable, or the next join's null check would compute it for every scanned word.
    return candidates_df.select(
        *key_columns, start, "length", F.concat_ws(" ", ngram).alias("phrase")
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal half-open ranges."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )

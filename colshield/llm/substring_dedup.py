"""Remove passages that occur in an earlier document, using one compressed FM-index per shard.

Querying every shard with every document would take quadratic time, so the data is sharded by content. The
seed of a window is its minimizer, the lowest hash among its short n-grams, so equal windows have equal seeds.
A fragment is a run of consecutive windows that share a seed, and it is assigned to that seed's shard.

1. Shuffle the seeds to find those shared between documents. Other fragments cannot match and are not shuffled.
2. Index each shard's fragments, query the index with them by backward search, and report the intervals
   whose matching statistics reach the window length in a document with a smaller id.
3. Remove those intervals from the texts.

Hashes are used only for routing; the index compares words by their bytes. To limit skew, the windows of a hot
seed are routed individually and salted, and each window's first occurrence is replicated to every salt for indexing.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colshield.llm.arrays import (
    HashIndex,
    from_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    runs,
    to_list_array,
    to_numpy,
)
from colshield.llm.corpus import (
    unpack_extra_columns,
    select_keyed_texts,
    collect_most_frequent,
    pack_extra_columns,
    with_struct_fields,
    join_result_column,
)
from colshield.llm.fm_index import FMIndex
from colshield.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    iter_text_chunks,
    iter_text_slices,
)
from colshield.sources.storage import materialize

_TEXT_BYTES_PER_SEED_GROUP = 8 << 20
_WINDOWS_PER_FRAGMENT = 32
_HOT_SEEDS = 1 << 20
_SIGHTINGS_OF_A_HOT_SEED = 16
_SALTS_PER_SHARD = 8

# Role flags: whether a shard indexes a fragment, queries with it, or both. A seed's two low bits are reserved for them.
_INDEX, _STREAM = 1, 2
_BOTH = _INDEX | _STREAM

_FRAGMENT = "route long, hot boolean, role byte, doc_id long, text_key long, start int, phrase binary"
_OUTCOME = "removed_spans array<struct<start: long, end: long>>, n_words long, n_removed long, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_words: int = 600_000
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Returns the rows of ``docs`` with ``n_words``, ``n_removed``, ``removed_spans`` (half-open word ranges) and
    ``kept_text``, overwriting columns of the same names. A word is removed along with its trailing whitespace,
    and all other bytes are preserved. Words are split on ASCII whitespace and compared without normalization
    against the original input. ``shard_words`` is the target index size and does not affect the result.

    A null text has no words and stays null. Texts shorter than the window are unchanged, and long texts are never
    truncated. Repeats within a document, or between rows that share an id, are kept. A row with a null id is
    unchanged and causes no removals from other rows. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_keyed_texts(docs)
    fragments_per_shard = max(1, 3 * shard_words // (4 * window))
    router = _detect_hot_seeds(
        texts, window, salt_fragments=fragments_per_shard // _SALTS_PER_SHARD + 1
    )
    shared_seeds = materialize(_find_shared_seeds(texts, router))

    fragments = materialize(
        _build_candidate_fragments(texts.join(shared_seeds, "doc_id", "left"), router)
    )
    shard_id = F.pmod(
        F.xxhash64("route"), F.lit(fragments.count() // fragments_per_shard + 1)
    )
    shards = (
        fragments.unionByName(_replicate_first_occurrences(fragments))
        .withColumn("shard", shard_id)
        .drop("route", "hot")
    )
    matches = _search_shards(shards, window).groupBy("doc_id", "text_key")
    duplicate_spans = materialize(
        matches.agg(F.collect_set("span").alias("removed_spans"))
    )

    # Marked nondeterministic so that a filter on the result does not make Spark evaluate the UDF twice per text.
    result = F.arrow_udf(_remove_spans, _OUTCOME).asNondeterministic()(
        F.col("text").cast("string"), "removed_spans"
    )
    output_columns = ["removed_spans", "n_words", "n_removed", "kept_text"]
    return with_struct_fields(
        join_result_column(docs, duplicate_spans, "removed_spans"),
        result,
        output_columns,
    )


def dedup_passages_in_place(
    docs: DataFrame, window: int = 50, length_column: str | None = None
) -> DataFrame:
    """Overwrite ``text`` using :func:`remove_repeated_passages`, and drop rows whose words are all removed.

    The output has the same columns as ``docs``. In modified rows, ``length_column`` is set to the new character count.
    """
    deduped = remove_repeated_passages(pack_extra_columns(docs), window)
    is_modified = F.col("n_removed") > 0
    retained = deduped.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    ).withColumn("text", F.col("kept_text"))
    if length_column in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(
            F.col("rest")[length_column]
        )
        retained = retained.withColumn(
            "rest", F.col("rest").withField(length_column, length)
        )
    return unpack_extra_columns(retained, docs.columns)


class _Fragments:
    """The fragments of a batch of texts, each with its text index, first word position, window count and seed."""

    def __init__(self, texts: pa.Array, window: int):
        self.words = TokenizedTexts(texts)
        self.word_hashes = self.words.hashes()
        seed_words = (window + 1) // 2
        min_hashes = ngram_hashes(self.word_hashes, seed_words)
        n_covered = 1
        ngrams_per_window = window - seed_words + 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step

        window_counts = np.maximum(self.words.counts - window + 1, 0)
        text_idx = lengths_to_segment_ids(window_counts)
        positions = ranges(self.words.offsets[:-1], window_counts)
        starts, lengths = runs(text_idx, min_hashes[positions])
        fragments_per_run = -(-lengths // _WINDOWS_PER_FRAGMENT)
        starts = (
            np.repeat(starts, fragments_per_run)
            + ranges(0, fragments_per_run) * _WINDOWS_PER_FRAGMENT
        )
        self.owners = text_idx[starts]
        self.places = positions[starts]
        self.windows = np.diff(starts, append=len(positions))
        self.seeds = mix64(min_hashes[self.places]) & ~_BOTH


@dataclass(frozen=True)
class _SeedRouter:
    window: int
    hot_seeds: HashIndex
    salts: np.ndarray


def _detect_hot_seeds(
    texts: DataFrame, window: int, salt_fragments: int
) -> _SeedRouter:
    """Sample the texts to detect seeds that would overload a shard. A missed seed only makes its shard larger.

    The salt count is based on a seed's windows, not its fragments, because in periodic text they are nearly all equal.
    """

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            fragments = _Fragments(chunk["text"], window)
            yield pa.record_batch(
                {"key": fragments.seeds, "windows": fragments.windows}
            )

    fraction = min(1.0, _SIGHTINGS_OF_A_HOT_SEED / salt_fragments)
    sampled_seeds = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(extract_seeds, "key long, windows long")
    )
    counts = sampled_seeds.groupBy("key").agg(
        F.count("*").alias("fragments"), F.sum("windows").alias("count")
    )
    hot_seeds = collect_most_frequent(
        materialize(counts.filter(F.col("fragments") > fraction * salt_fragments)),
        _HOT_SEEDS,
    )
    salt_counts = np.ceil(
        to_numpy(hot_seeds["count"]) / fraction / salt_fragments
    ).astype(np.int64)
    return _SeedRouter(window, HashIndex(to_numpy(hot_seeds["key"])), salt_counts)


def _find_shared_seeds(texts: DataFrame, router: _SeedRouter) -> DataFrame:
    """For each ``doc_id``, return the ``seeds`` shared with other documents, each tagged with its fragment's role."""
    n_groups = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _TEXT_BYTES_PER_SEED_GROUP + 1

    def bucket_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            fragments = _Fragments(chunk["text"], router.window)
            groups = (fragments.seeds >> 2) % n_groups
            cold_idx = np.flatnonzero(router.hot_seeds.find(fragments.seeds) < 0)
            cold_idx = cold_idx[np.argsort(groups[cold_idx], kind="stable")]
            starts, lengths = runs(groups[cold_idx])
            ids = to_list_array(
                lengths, to_numpy(chunk["doc_id"])[fragments.owners[cold_idx]]
            )
            seeds = to_list_array(lengths, fragments.seeds[cold_idx])
            yield pa.record_batch(
                {"group": groups[cold_idx[starts]], "seeds": seeds, "ids": ids}
            )

    def assign_roles(group: pa.Table) -> pa.Table:
        seeds, ids = (
            from_list_array(group["seeds"])[1],
            from_list_array(group["ids"])[1],
        )
        order = np.argsort(seeds)
        seeds, ids = seeds[order], ids[order]
        starts, lengths = runs(seeds)
        min_ids, max_ids = (
            np.repeat(ufunc.reduceat(ids, starts), lengths)
            for ufunc in (np.minimum, np.maximum)
        )
        roles = _INDEX * (ids < max_ids) + _STREAM * (ids > min_ids)
        return pa.table({"doc_id": ids[roles > 0], "seed": (seeds | roles)[roles > 0]})

    bucketed = texts.select("doc_id", "text").mapInArrow(
        bucket_seeds, "group long, seeds array<long>, ids array<long>"
    )
    tagged_seeds = bucketed.groupBy("group").applyInArrow(
        assign_roles, "doc_id long, seed long"
    )
    return (
        tagged_seeds.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set("seed").alias("seeds"))
    )


def _build_candidate_fragments(texts: DataFrame, router: _SeedRouter) -> DataFrame:
    """Return the fragments whose seed is shared between documents, plus the individual windows of hot seeds."""

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            fragments = _Fragments(chunk["text"], router.window)
            ids = to_numpy(chunk["doc_id"])
            counts, tagged_seeds = from_list_array(chunk["seeds"])
            shared_seed_idx = HashIndex(
                (tagged_seeds & ~_BOTH) ^ mix64(lengths_to_segment_ids(counts))
            ).find(fragments.seeds ^ mix64(fragments.owners))
            cold_idx = np.flatnonzero(shared_seed_idx >= 0)

            hot_seed_idx = router.hot_seeds.find(fragments.seeds)
            hot_idx = np.flatnonzero(hot_seed_idx >= 0)
            hot_positions = ranges(
                fragments.places[hot_idx], fragments.windows[hot_idx]
            )
            hot_idx = np.repeat(hot_idx, fragments.windows[hot_idx])
            salts = mix64(
                mix64(ids[fragments.owners[hot_idx]])
                + hot_positions
                - fragments.words.offsets[fragments.owners[hot_idx]]
            )
            salts %= router.salts[hot_seed_idx[hot_idx]]
            hot_routes = (
                ngram_hashes(fragments.word_hashes, router.window)[hot_positions]
                + salts
            )

            text_idx = fragments.owners[np.append(cold_idx, hot_idx)]
            positions = np.append(fragments.places[cold_idx], hot_positions)
            lengths = (
                np.append(fragments.windows[cold_idx], np.ones_like(hot_idx))
                + router.window
                - 1
            )
            columns = {
                "route": np.append(fragments.seeds[cold_idx], hot_routes),
                "hot": np.arange(len(positions)) >= len(cold_idx),
                "role": np.append(
                    tagged_seeds[shared_seed_idx[cold_idx]] & _BOTH,
                    np.full_like(hot_idx, _BOTH),
                ).astype(np.int8),
                "doc_id": ids[text_idx],
                "text_key": to_numpy(chunk["text_key"])[text_idx],
                "start": (positions - fragments.words.offsets[text_idx]).astype(
                    np.int32
                ),
                "phrase": fragments.words.phrases(ranges(positions, lengths), lengths),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(extract_fragments, _FRAGMENT)


def _replicate_first_occurrences(fragments: DataFrame) -> DataFrame:
    """Return an index-only copy of each hot window's first occurrence for every salt that lacks it."""
    per_salt = (
        fragments.filter("hot")
        .groupBy("phrase", "route", "hot")
        .agg(F.min("doc_id").alias("first_here"))
    )
    first_occurrences = per_salt.withColumn(
        "doc_id", F.min("first_here").over(Window.partitionBy("phrase"))
    )
    placeholder_columns = {"text_key": F.lit(0).cast("long"), "start": F.lit(0)}
    replicas = first_occurrences.filter(F.col("doc_id") < F.col("first_here")).drop(
        "first_here"
    )
    return replicas.withColumns(
        {"role": F.lit(_INDEX).cast("byte"), **placeholder_columns}
    )


def _search_shards(shards: DataFrame, window: int) -> DataFrame:
    """Find each text's repeated word ranges. A ``span`` packs the start in its high 32 bits, the end in its low 32."""

    def search_shard(shard: pa.Table) -> pa.Table:
        ids = to_numpy(shard["doc_id"])
        roles = to_numpy(shard["role"])
        index_rows = np.flatnonzero(roles & _INDEX)
        query_rows = np.flatnonzero(roles & _STREAM)
        rows, spans = np.zeros((2, 0), np.int64)
        if index_rows.size and query_rows.size:
            encoded = (
                shard["phrase"].take(index_rows).combine_chunks().dictionary_encode()
            )
            min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, to_numpy(encoded.indices), ids[index_rows])
            index = FMIndex(encoded.dictionary, min_doc_ids, window)
            rows, match_starts, match_ends = _find_earlier_matches(
                index,
                shard["phrase"].take(query_rows).combine_chunks(),
                ids[query_rows],
            )
            rows = query_rows[rows]
            fragment_starts = to_numpy(shard["start"])[rows]
            spans = (fragment_starts + match_starts) << 32 | (
                fragment_starts + match_ends
            )
        return (
            shard.select(["doc_id", "text_key"])
            .take(rows)
            .append_column("span", pa.array(spans))
        )

    spans = shards.groupBy("shard").applyInArrow(
        search_shard, "doc_id long, text_key long, span long"
    )
    return spans.repartition("doc_id")


def _find_earlier_matches(
    index: FMIndex, phrases: pa.Array, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index, start and end of each word range with a full-depth match in a smaller-id document."""
    encoded = phrases.dictionary_encode()
    lengths, match_lengths, min_doc_ids = index.matching_statistics(encoded.dictionary)
    codes = to_numpy(encoded.indices)
    window_counts = lengths[codes] - index.depth + 1
    phrase_idx = lengths_to_segment_ids(window_counts)
    positions = ranges(lengths_to_offsets(lengths)[codes], window_counts)
    local_positions = ranges(0, window_counts)
    is_duplicate = (match_lengths[positions] >= index.depth) & (
        min_doc_ids[positions] < ids[phrase_idx]
    )
    starts, counts = runs(phrase_idx, is_duplicate)
    starts, counts = starts[is_duplicate[starts]], counts[is_duplicate[starts]]
    return (
        phrase_idx[starts],
        local_positions[starts],
        local_positions[starts] + counts + index.depth - 1,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_chunk(texts[text_slice], spans[text_slice])
            for text_slice in iter_text_slices(texts)
        ]
    )


def _remove_spans_from_chunk(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Merge each text's overlapping spans and remove them from the text."""
    words = TokenizedTexts(texts)
    counts, packed_spans = from_list_array(spans)
    base_offsets = np.repeat(words.offsets[:-1], counts)
    n_boundaries = len(words.starts) + 1
    text_idx = words.owners()
    start_counts, end_counts = (
        np.bincount(base_offsets + boundary, minlength=n_boundaries)
        for boundary in (packed_spans >> 32, packed_spans & 0xFFFFFFFF)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    starts, lengths = runs(text_idx, is_removed)
    starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
    text_idx = text_idx[starts]

    text_starts = words.text_starts[:-1]
    text_ends = words.text_starts[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[starts + lengths], text_ends[text_idx]
    )
    bounds = np.sort(
        np.concatenate([text_starts, words.starts[starts], span_byte_ends, text_ends])
    ).tolist()
    segments = [words.data[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]
    n_spans = np.bincount(text_idx, minlength=len(texts))
    segment_offsets = lengths_to_offsets(n_spans + 1)
    validity = texts.is_valid().to_pylist()
    kept_texts = [
        b"".join(segments[start:end]) if is_valid else None
        for start, end, is_valid in zip(segment_offsets, segment_offsets[1:], validity)
    ]

    local_starts = starts - words.offsets[text_idx]
    columns = {
        "removed_spans": to_list_array(
            n_spans,
            pa.StructArray.from_arrays(
                [local_starts, local_starts + lengths], ["start", "end"]
            ),
        ),
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, lengths, len(texts)).astype(np.int64),
        "kept_text": pa.array(kept_texts, pa.binary()).view(pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()

"""Toxicity scoring by weighted k-nearest-neighbour voting over labelled examples.

Texts are represented as TF-IDF vectors, and a block-max index finds their exact nearest neighbours by cosine
similarity. Abuse is usually a few words in a long text, so neighbours over the full vocabulary only share a topic.
The vocabulary is therefore reduced by supervised feature selection (Yang and Pedersen, ICML 1997). Cosine
similarity ignores how much of a text the selected terms make up, so that density helps resolve split votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colshield.llm.arrays import (
    HashIndex,
    from_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    segment_value_counts,
    to_list_array,
    to_numpy,
)
from colshield.llm.block_max import BlockMaxIndex, SparseRows
from colshield.llm.corpus import with_struct_fields
from colshield.llm.labelled import fit_logistic, sample_labels, sigmoid, join_texts
from colshield.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    map_texts_to_struct,
    ngram_hashes,
    iter_text_chunks,
)
from colshield.sources.storage import materialize

_STEM_BYTES = 4
_FALSE_DISCOVERY_BOUND = 0.5
_NUM_MINHASHES = 3
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, label: int, similarity: double>>"
)


@dataclass(frozen=True)
class TfIdf:
    """Vectorizer producing L2-normalized ``(1 + ln tf) * idf`` vectors over a fixed vocabulary."""

    terms: HashIndex
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return each text's vector and density, the smoothed fraction of its terms that are in the vocabulary."""
        hashes, lengths = _hash_terms(texts)
        text_indices, term_ids, counts = _count_known_terms(hashes, lengths, self.terms)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        norms = np.sqrt(np.bincount(text_indices, weights**2))
        density = (np.bincount(text_indices, counts, len(texts)) + 0.1) / (lengths + 1)
        return (
            SparseRows(
                np.bincount(text_indices, minlength=len(texts)),
                term_ids,
                weights / norms[text_indices],
            ),
            density,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with a logistic calibration that maps their vote to a probability."""

    space: TfIdf
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    usual_density: float = 1.0
    calibration: np.ndarray | None = None

    def ballot(
        self,
        neighbour_indices: np.ndarray,
        similarities: np.ndarray,
        density: np.ndarray,
    ) -> np.ndarray:
        """Build the calibration features: the vote, log relative density scaled by vote variance, and an intercept.

        The vote is the fraction of toxic neighbours, weighted by ``(1 - cosine distance) ** 2``. Adding 1 to the
        denominator shrinks it towards zero when evidence is weak.
        """
        weights = similarities**2
        vote = (weights * np.append(self.example_labels, 0)[neighbour_indices]).sum(
            axis=1
        ) / (weights.sum(axis=1) + 1)
        return np.column_stack(
            [
                vote,
                vote * (1 - vote) * np.log(density / self.usual_density),
                np.ones_like(vote),
            ]
        )

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        vectors, density = self.space.vectors(texts)
        neighbour_indices, similarities = self.index.nearest(vectors, self.neighbours)
        features = self.ballot(neighbour_indices, similarities, density)
        score = (
            np.zeros(len(texts))
            if self.calibration is None
            else sigmoid((features * self.calibration).sum(axis=1))
        )
        is_match = neighbour_indices >= 0
        fields = [
            self.example_ids[neighbour_indices[is_match]],
            self.example_labels[neighbour_indices[is_match]],
            similarities[is_match],
        ]
        evidence = to_list_array(
            is_match.sum(axis=1),
            pa.StructArray.from_arrays(fields, ["doc_id", "label", "similarity"]),
        )
        return {"score": score, "evidence": evidence}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 30_000,
    min_odds_ratio: float = 10,
) -> ToxicityModel:
    """Fit a model on ``labels``, rows of ``doc_id`` and ``label`` (1: toxic), joined to their texts in ``docs``.

    At most ``max_examples`` labelled rows are used, which bounds the size of the model sent to each task; all of
    their discriminative terms are kept. Near-duplicates count as one example. A term must raise the odds of
    toxicity by a factor of ``min_odds_ratio``; its document frequency is computed over all of ``docs``. The vote is
    calibrated by Platt scaling on leave-one-out predictions. If there are no toxic examples, every score is 0.
    """
    examples = _deduplicate_examples(
        materialize(join_texts(sample_labels(labels, max_examples), docs))
    )
    tfidf = _fit_tfidf(_select_discriminative_terms(examples, min_odds_ratio), docs)

    def vectorize(texts: pa.Array) -> dict[str, pa.Array]:
        (lengths, terms, weights), density = tfidf.vectors(texts)
        return {
            "terms": to_list_array(lengths, terms),
            "weights": to_list_array(lengths, weights),
            "density": density,
        }

    vector_col = map_texts_to_struct(
        vectorize, "terms array<long>, weights array<double>, density double"
    )
    vectorized_df = with_struct_fields(
        examples, vector_col, ["terms", "weights", "density"]
    ).drop("text")
    # Sort by highest-weighted term so examples that share it share blocks, keeping other blocks' upper bounds low.
    # Examples with no terms sort last and are excluded from the index.
    top_term = F.array_max(F.arrays_zip("weights", "terms"))
    table = vectorized_df.withColumns(
        {"term": top_term["terms"], "weight": top_term["weights"]}
    ).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("term", "weight", "doc_id")]
    )
    vectors = SparseRows(
        *from_list_array(table["terms"]), from_list_array(table["weights"])[1]
    )
    index = BlockMaxIndex(
        vectors.take(np.flatnonzero(vectors.lengths)), len(tfidf.terms)
    )
    model = ToxicityModel(
        tfidf, index, to_numpy(table["doc_id"]), to_numpy(table["label"]), neighbours
    )
    return (
        _calibrate_model(model, vectors, to_numpy(table["density"]))
        if model.example_labels.any()
        else model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of being toxic, and ``evidence``, the nearest examples, closest first.

    Runs in a single pass with no shuffle. Each result depends only on the row's full text, so ids may be null or
    duplicated. A text with no discriminative terms, including a null or empty one, has no evidence and is scored at
    the toxic rate of such examples. Ties between examples are broken by index order. Existing columns with the same
    names are overwritten, and empty input returns no rows.
    """
    return with_struct_fields(docs, _prediction_column(model), ["score", "evidence"])


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose :func:`score_toxicity` score is below ``threshold``."""
    return docs.filter(_prediction_column(model)["score"] < threshold)


def _prediction_column(model: ToxicityModel) -> Column:
    return map_texts_to_struct(model.judge, _PREDICTION_SCHEMA)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened term hashes and the number of terms per text.

    Each word yields two terms: the word itself and a prefix stem that matches its inflections.
    """
    words = TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
    return (
        np.stack([words.hashes(), ~words.hashes(_STEM_BYTES)], axis=1).ravel(),
        2 * words.counts,
    )


def _count_known_terms(
    hashes: np.ndarray, counts: np.ndarray, vocabulary: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term id and count of every in-vocabulary term in each text."""
    term_ids = vocabulary.find(hashes)
    matches = np.flatnonzero(term_ids >= 0)
    return segment_value_counts(
        term_ids[matches].astype(np.int64),
        np.diff(matches.searchsorted(lengths_to_offsets(counts))),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a label and a MinHash with a lower ``doc_id``.

    Otherwise the words of a single repeated text would look discriminative.
    """

    def compute_minhashes(texts: pa.Array) -> dict[str, pa.Array]:
        words = TokenizedTexts(texts)
        shingle_counts = np.maximum(words.counts - 4, 0)
        shingles = ngram_hashes(words.hashes(), 5)[
            ranges(words.offsets[:-1], shingle_counts)
        ]
        starts = lengths_to_offsets(shingle_counts)[:-1][shingle_counts > 0]
        minhashes = [
            np.minimum.reduceat(mix64(shingles + seed), starts)
            for seed in range(2 * _NUM_MINHASHES)
        ]
        sketches = np.stack(minhashes[0::2], axis=1) ^ np.stack(minhashes[1::2], axis=1)
        return {
            "sketches": to_list_array(
                (shingle_counts > 0) * _NUM_MINHASHES, sketches.ravel()
            )
        }

    sketch_col = F.explode_outer(
        map_texts_to_struct(compute_minhashes, "sketches array<long>")["sketches"]
    ).alias("sketch")
    sketches_df = examples.select("doc_id", "label", sketch_col).filter(
        F.col("sketch").isNotNull()
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("label", "sketch"))
    duplicates_df = (
        sketches_df.withColumn("first", min_doc_id)
        .filter(F.col("doc_id") > F.col("first"))
        .select("doc_id")
    )
    return examples.join(F.broadcast(materialize(duplicates_df)), "doc_id", "left_anti")


def _select_discriminative_terms(
    examples: DataFrame, min_odds_ratio: float
) -> HashIndex:
    """Select the terms that are significantly associated with toxic examples.

    Applies the Benjamini-Hochberg procedure to the likelihood-ratio bound on each p-value. This keeps false
    discoveries proportional to true ones, so the vote can outweigh them.
    """

    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            text_indices, terms, _ = segment_value_counts(*_hash_terms(chunk["text"]))
            unique_terms, inverse, doc_counts = np.unique(
                terms, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse, to_numpy(chunk["label"])[text_indices]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": unique_terms,
                    "toxic": toxic_counts,
                    "clean": doc_counts - toxic_counts,
                }
            )

    toxic, clean = F.col("toxic"), F.col("clean")
    by_term = examples.mapInArrow(
        count_terms_by_label, "term long, toxic long, clean long"
    ).groupBy("term")
    candidates_df = materialize(
        by_term.agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")).filter(
            toxic + clean > 2
        )
    )
    n_candidates, n_toxic, n_clean = candidates_df.agg(
        F.count("*"), F.sum(toxic), F.sum(clean)
    ).first()
    base_rate = ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 2)

    def log_likelihood_ratio(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (toxic + clean) / expected_rate)
        ).otherwise(0)

    log_ratio = log_likelihood_ratio(toxic, base_rate) + log_likelihood_ratio(
        clean, 1 - base_rate
    )
    exceeds_odds_ratio = toxic * (1 - base_rate) > min_odds_ratio * clean * base_rate
    table = (
        candidates_df.filter(exceeds_odds_ratio)
        .select("term", log_ratio.alias("log_ratio"))
        .toArrow()
    )
    terms, log_ratios = map(
        to_numpy,
        table.sort_by([("log_ratio", "descending"), ("term", "ascending")]).columns,
    )
    ranks = np.arange(1, len(terms) + 1)
    n_selected = ranks[
        n_candidates * np.exp(-log_ratios) <= _FALSE_DISCOVERY_BOUND * ranks
    ].max(initial=0)
    return HashIndex(np.sort(terms[:n_selected]))


def _fit_tfidf(vocabulary: HashIndex, docs: DataFrame) -> TfIdf:
    """Fit IDF weights from document frequencies over ``docs``. An extra final slot holds the total document count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            _, term_ids, _ = _count_known_terms(*_hash_terms(chunk["text"]), vocabulary)
            doc_counts += np.append(
                np.bincount(term_ids, minlength=len(vocabulary)), len(chunk)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts_df = docs.select(F.col("text").cast("string")).mapInArrow(
        count_documents, "term long, texts long"
    )
    frequencies = np.zeros(len(vocabulary) + 1)
    for term_id, doc_count in (
        partial_counts_df.groupBy("term").agg(F.sum("texts")).collect()
    ):
        frequencies[term_id] = doc_count
    return TfIdf(vocabulary, 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])))


def _calibrate_model(
    model: ToxicityModel, vectors: SparseRows, density: np.ndarray
) -> ToxicityModel:
    if vectors.lengths.any():
        model = replace(model, usual_density=np.median(density[vectors.lengths > 0]))
    neighbour_indices, similarities = model.index.nearest(vectors, model.neighbours + 1)
    leave_one_out = np.argsort(
        neighbour_indices == np.arange(len(neighbour_indices))[:, None],
        axis=1,
        kind="stable",
    )[:, :-1]
    features = model.ballot(
        np.take_along_axis(neighbour_indices, leave_one_out, 1),
        np.take_along_axis(similarities, leave_one_out, 1),
        density,
    )
    n_clean, n_toxic = np.bincount(model.example_labels, minlength=2)
    targets = np.where(
        model.example_labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)
    )
    return replace(model, calibration=fit_logistic(features, targets, penalty=1e-3))

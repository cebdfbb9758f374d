"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and sampling.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized before the next stage starts, so a failure
loses at most one stage. See each stage's operator for how null, empty, very long and duplicate rows are handled.
Extra columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from colshield.llm import jobs
from colshield.llm.decontamination import remove_benchmark_spans
from colshield.llm.jaccard_join import drop_near_duplicates
from colshield.llm.mixing import draw_mixture, fit_mixture, with_tokens_and_topic
from colshield.llm.substring_dedup import dedup_passages_in_place
from colshield.llm.toxicity import drop_toxic
from colshield.sources.storage import materialize_step


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic using the labelled examples in ``sf_dir``. Null text is treated as empty."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.TOXIC)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by ID and keep the first document of each near-duplicate cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents whose words are all removed.

    ``n_chars`` is updated for modified texts. All other rows, including those with no words, are unchanged.
    """
    return dedup_passages_in_place(docs, jobs.PASSAGE_WORDS, length_column="n_chars")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``.

    All benchmark spans are removed from the remaining documents, and ``n_chars`` is updated.
    """
    benchmark_df = jobs.read_table(spark, sf_dir, "benchmark")
    return remove_benchmark_spans(
        docs, benchmark_df, jobs.BENCHMARK_WORDS, jobs.CONTAMINATED_PERCENT, "n_chars"
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, adding or replacing ``n_tokens``, ``probability`` and ``margin_miss``.

    ``topic`` is inferred from the texts unless already present. A null source is treated as its own category.
    """
    annotated_df = with_tokens_and_topic(docs)
    return draw_mixture(
        annotated_df, fit_mixture(annotated_df, jobs.MIX_TARGETS, jobs.MIX_TOKEN_SHARE)
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final materialized result."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
    return docs

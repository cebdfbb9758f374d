"""Predefined corpus jobs with production parameters. Input tables are read from ``<data_dir>/<name>.parquet``.

Each constant ending in ``_SQL`` is a brute-force DuckDB reference implementation of the job above it. The tests
compare the job's output against it.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.llm.chat_format import format_chats, parse_formatted_chats
from colshield.llm.chat_layouts import normalize_turns, columns_to_record
from colshield.llm.decontamination import find_contamination
from colshield.llm.exact_dedup import group_exact_duplicates
from colshield.llm.jaccard_join import jaccard_join
from colshield.llm.language_model import score_with_language_model
from colshield.llm.mixing import (
    MarginTarget,
    fit_mixture,
    sample_mixture,
    with_tokens_and_topic,
)
from colshield.llm.periodic_runs import find_periodic_runs
from colshield.llm.quality import (
    fit_ranker,
    build_preference_pairs,
    rank_documents,
    find_best_threshold_quantile,
    threshold_by_quantile,
)
from colshield.llm.spelling import (
    count_words,
    group_spellings,
    extract_word_occurrences,
)
from colshield.llm.substring_dedup import remove_repeated_passages
from colshield.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from colshield.llm.vector_dedup import link_near_vectors
from colshield.sources.storage import materialize

NEAR_COSINE = 0.95
GOOD_QUALITY = 0.7
TOXIC = 0.3
SHINGLE_WORDS, NEAR_JACCARD = 3, 0.9
PASSAGE_WORDS = 13
BENCHMARK_WORDS, CONTAMINATED_PERCENT = 13, 5
SHORTEST_WORD, RAREST_WORD, FORM_RATIO = 7, 2, 10
RUN_REPEATS, RUN_WORDS = 4, 6

# Sample half of the tokens. Rebalance sources strongly and languages mildly, and preserve topic proportions.
MIX_TOKEN_SHARE = 0.5
MIX_TARGETS = (
    MarginTarget("source", exponent=0.3),
    MarginTarget("lang", exponent=0.8),
    MarginTarget("topic"),
)

_LOWERED_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_LINKED = """
reach(id, other) AS (FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other),
linked AS (FROM (SELECT id, count(*) AS n_links FROM links GROUP BY id)
           JOIN (SELECT id, min(other) AS lowest FROM reach GROUP BY id) USING (id))"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity, and mark the smallest id in each group as kept."""
    return link_near_vectors(read_table(spark, data_dir, "embeddings"), NEAR_COSINE)


EMBEDDING_NEAR_DEDUP_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links(id, other) AS (
    SELECT a.vec_id, b.vec_id FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= {NEAR_COSINE}),{_LINKED}
SELECT vec_id, coalesce(n_links, 0) AS n_links, least(vec_id, lowest) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN linked ON id = vec_id"""


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a pairwise ranker trained on labelled documents, holding out 25% of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir, "quality")
    ranked = rank_documents(docs, fit_ranker(docs, build_preference_pairs(labels)))
    scored = threshold_by_quantile(
        ranked, find_best_threshold_quantile(ranked, labels), GOOD_QUALITY
    )
    return scored.select(*_prediction_columns(GOOD_QUALITY), "strength", "quantile")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    groups = jaccard_join(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, NEAR_JACCARD
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


NGRAM_JACCARD_JOIN_SQL = rf"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([w[i:i + 2] FOR i IN generate_series(1, greatest(len(w) - 2, 1))]) AS shingle
    FROM split WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links(id, other) AS (
    SELECT a.doc_id, b.doc_id FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL HAVING 100 * count(*) >= 90 * (min(a.n_shingles + b.n_shingles) - count(*))),{_LINKED}
SELECT doc_id, n_shingles, least(doc_id, lowest) AS component_id, coalesce(n_links, 0) AS n_links,
       doc_id = component_id AS kept
FROM sizes LEFT JOIN linked ON id = doc_id"""


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, holding out 25% of them."""
    return fit_toxicity(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def toxicity_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, and list the labelled examples that the score is based on."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(*_prediction_columns(TOXIC), "evidence")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, and return word counts and a hash of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _hash_words("kept_text").alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM documents),
words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n_words,
           unnest([array_to_string(w[i:i + 12], ' ') FOR i IN generate_series(1, len(w))]) AS phrase
    FROM split),
windows AS (SELECT *, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS seen FROM words),
judged AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM windows)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    return score_with_language_model(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(0, of=10)
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and hash the ids of the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        docs, benchmark, BENCHMARK_WORDS, CONTAMINATED_PERCENT
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_DECONTAMINATION_SQL = f"""
WITH items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_PLAIN_WORDS} AS w, least(len(w), 13) AS n FROM benchmark),
docs AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
wanted AS (SELECT item, unnest([w[i:i + n - 1] FOR i IN generate_series(1, len(w) - n + 1)]) AS phrase FROM items),
sliced AS (
    SELECT doc_id, n, [w[i:i + n - 1] FOR i IN generate_series(1, len(w) - n + 1)] AS phrases
    FROM docs, (SELECT DISTINCT n FROM items WHERE n > 0)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS place
    FROM (SELECT doc_id, n, unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS start FROM sliced)
    JOIN wanted USING (phrase))
SELECT doc_id, min(len(w)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling probabilities by raking to source, language and topic targets, and draw the sample.

    If the corpus cannot meet the targets, ``margin_miss`` reports how far the document's margins deviate from them.
    """
    docs = with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    doc_metadata = materialize(
        docs.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return sample_mixture(
        doc_metadata, fit_mixture(doc_metadata, MIX_TARGETS, MIX_TOKEN_SHARE)
    )


def turn_records(conversations: DataFrame) -> DataFrame:
    """Convert rows with a ``conv_id`` and a ``turn`` number to records, whatever the schema of the other columns."""
    record = columns_to_record(conversations)
    return conversations.select(
        "conv_id", F.col("turn").alias("position"), record.alias("record")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training example, with a loss mask that selects the assistant's text."""
    return format_chats(
        normalize_turns(turn_records(read_table(spark, data_dir, "conversations")))
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, parse the output back, and hash the turns and the text selected by the loss mask."""
    examples = parse_formatted_chats(
        format_chats(normalize_turns(records, role_aliases={}))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join("loss_texts", "")
    return examples.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_unrecognised",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each rare spelling in the corpus to a much more frequent word at edit distance 1."""
    return spelling_groups(
        extract_word_occurrences(
            read_table(spark, data_dir, "documents"), SHORTEST_WORD
        )
    )


SPELLING_VARIANTS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_LOWERED_TEXT}, '[a-z\x{{C0}}-\x{{FF}}]+')) AS word FROM documents)
    WHERE length(word) >= {SHORTEST_WORD} GROUP BY word HAVING n >= {RAREST_WORD}),
patterns AS (
    SELECT word, n, unnest([word[:i - 1] || '?' || word[i + 1:] FOR i IN generate_series(1, length(word))]
                           || [word[:i] || '?' || word[i + 1:] FOR i IN generate_series(0, length(word))]) AS pattern
    FROM words),
near AS (
    SELECT a.word, count(DISTINCT b.word) AS n_near, first(b.word ORDER BY b.n DESC, b.word) AS best, max(b.n) AS most
    FROM patterns a JOIN patterns b ON a.pattern = b.pattern AND a.word <> b.word GROUP BY a.word),
formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(most >= {FORM_RATIO} * n, best, NULL) AS form,
           if(form IS NULL, NULL, most) AS form_n
    FROM words LEFT JOIN near USING (word)),
roots(word, root) AS (
    SELECT word, word FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN roots ON form = roots.word)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN roots USING (word)"""


def spelling_groups(occurrences: DataFrame) -> DataFrame:
    """Count each ``word``, and group spelling variants among words that meet the minimum length and frequency."""
    return group_spellings(
        count_words(occurrences, SHORTEST_WORD, RAREST_WORD), FORM_RATIO
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's periodic runs, and return its text with every run collapsed to a single occurrence."""
    return find_periodic_runs(
        read_table(spark, data_dir, "documents"), RUN_REPEATS, RUN_WORDS
    ).drop("text")


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, with hashes of all its runs and of the collapsed text."""
    with_runs = find_periodic_runs(docs, RUN_REPEATS, RUN_WORDS)
    longest = F.array_min(
        F.transform(
            "runs",
            lambda run: F.struct((-run["length"]).alias("rank"), run.alias("run")),
        )
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return with_runs.withColumn("longest", longest["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        _hash_words("collapsed_text").alias("collapsed_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, and mark the largest id in each group as kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return group_exact_duplicates(read_table(spark, data_dir, "documents"), digest)


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def _hash_words(text: str) -> Column:
    """Return the SHA-256 of a text column's words, joined by single spaces."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.sha2(
        F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")),
        256,
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_in_fold(2, of=4))
        .select("doc_id", F.col(name).alias("label"))
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]

"""Synthetic text generators and pure-Python reference helpers for tests."""

import random
import re
import string

import pyarrow as pa

from tests.support.compare import collect_dicts

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "two words",
    "É é   😀 İ",
    "x" * 5_000,
    "same " * 400,
    "nul\x00byte",
]


def generate_text(seed, n_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(words)


def lowercase_ascii(text):
    return (text or "").translate(_LOWER_ASCII)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, **extra_columns):
    """Create a DataFrame from ``(doc_id, text)`` pairs, with optional constant columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return spark.createDataFrame(
        pa.table(
            columns
            | {
                name: pa.repeat(value, len(rows))
                for name, value in extra_columns.items()
            }
        )
    )


def collect_by_id(df, key="doc_id"):
    rows = collect_dicts(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def brute_force_components(ids, has_edge):
    """Map each ID to its degree and the minimum ID in its connected component, by comparing all pairs."""
    neighbors = {
        node: [other for other in ids if other != node and has_edge(node, other)]
        for node in ids
    }
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in ids}

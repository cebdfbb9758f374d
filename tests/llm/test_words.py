import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from colshield.llm.arrays import HashIndex, mix64, portions
from colshield.llm.words import TokenizedTexts
from tests.llm.texts import split_words


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("ab \n\x0b\x00é😀 ", max_size=40)
        | st.text("ab", min_size=60, max_size=70)
    )
)
def test_tokenization_matches_regex_and_only_equal_words_share_a_hash(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.phrases(
        np.arange(len(all_words)), tokenized.counts
    ).to_pylist() == [" ".join(words).encode() for words in expected]
    assert (
        len(set(zip(all_words, tokenized.hashes())))
        == len(set(all_words))
        == len(set(tokenized.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == 100


def test_hash_index_finds_only_indexed_hashes():
    hashes = np.append(
        mix64(np.arange(1, 2_000)), [np.iinfo(np.int64).min, np.iinfo(np.int64).max, 0]
    )
    assert HashIndex(hashes[1_000:]).find(hashes).tolist() == [-1] * 1_000 + list(
        range(len(hashes) - 1_000)
    )
    assert set(HashIndex(hashes[:0]).find(hashes)) == {-1}


def test_batches_cover_all_items_and_isolate_oversized_ones():
    assert list(portions(np.array([2, 2, 9, 0, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]

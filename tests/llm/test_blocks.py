"""Test the sorting, tokenization and batching helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stratiform.llm.arrays import stable_argsort
from stratiform.llm.blocks import rebatch_by_bytes
from stratiform.llm.words import TokenizedTexts
from tests.llm.corpus import split_words


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_stable_argsort_matches_numpy(numbers):
    keys = np.array(numbers, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@given(st.lists(st.text("ab\x00é \n\x0b\x1c", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of(pa.array(texts))
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(words, tokenized.hashes, strict=True)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


def test_rebatch_limits_text_bytes_other_column_bytes_and_row_count():
    def get_batch_sizes(**columns):
        return [
            batch.num_rows
            for batch in rebatch_by_bytes(pa.table(columns).to_batches(7), 640)
        ]

    assert get_batch_sizes(text=["x" * 300] * 4 + ["x" * 9000, "x"]) == [2, 2, 1, 1]
    assert get_batch_sizes(text=[None] * 5 + ["x"], html=["y" * 300] * 6) == [3, 3]
    assert get_batch_sizes(text=[""] * 25) == [10, 10, 5]

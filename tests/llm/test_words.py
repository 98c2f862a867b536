import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import words
from shoptrail.llm.ragged import Ragged
from shoptrail.llm.tasks import iter_text_slices
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("aab \n\té😀\x00", max_size=60), max_size=6)


def assert_hashes_one_to_one(items, hashes):
    pairs = set(zip(items, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(items)) == len(set(hashes.tolist()))


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    word_hashes = words.hash_words(
        Ragged.from_arrow(pa.array(texts, pa.string())), words.NON_SPACE
    )
    ngrams = [
        list(zip(*(split_words(text)[shift:] for shift in range(n)))) for text in texts
    ]
    ngram_hashes = words.hash_ngrams(word_hashes, n)
    assert ngram_hashes.lengths.tolist() == list(map(len, ngrams))
    assert_hashes_one_to_one(
        [ngram for row in ngrams for ngram in row], ngram_hashes.values
    )


def test_word_hash_depends_on_every_byte_and_length():
    variants = [
        b"a" * position + b"b" + b"a" * (40 - position) for position in range(41)
    ]
    variants += [b"a" + b"\x00" * count for count in range(20)]
    variants += [b"--------" + b"a" * 8 + b"b" * 8, b"--------" + b"b" * 8 + b"a" * 8]
    hashes = words.hash_words(Ragged.from_bytes(variants * 2), words.NON_SPACE)
    assert_hashes_one_to_one(variants * 2, hashes.values)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_slices_contain_each_full_text_exactly_once(texts, slice_bytes):
    slices = iter_text_slices(pa.array(["skipped", *texts])[1:], slice_bytes)
    actual = [
        (start + i, bytes(text))
        for start, text_slice in slices
        for i, text in enumerate(text_slice)
    ]
    assert actual == [(i, (text or "").encode()) for i, text in enumerate(texts)]


def test_empty_rows_reduce_to_zero():
    rows = Ragged(np.array([5, 6, 7]), np.array([0, 0, 2, 2, 3, 3]))
    assert rows.reduce(np.add).tolist() == [0, 11, 0, 7, 0]

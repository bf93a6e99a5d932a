import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, extract_words
from trialsync.llm.arrays import IntHashTable, cuts, distinct_pairs
from trialsync.llm.texts import Words

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("aAbé\0 \n", max_size=30), max_size=6
    )
)
def test_words_and_hashes_match_regex_reference(texts):
    words = Words.split(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [extract_words(text) for text in texts]
    actual = [cell.decode() for cell in words.cells().to_pylist()]
    assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
    assert actual == [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@deterministic_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**31 - 1])] * 2)))
def test_distinct_pairs_deduplicates_and_sorts(pairs):
    first, second = np.array(pairs, np.int32).reshape(-1, 2).T
    assert list(zip(*distinct_pairs(first, second))) == sorted(set(pairs))


def test_hash_table_preserves_entries_on_resize():
    keys = np.random.default_rng(0).permutation(50_000) << 21
    table = IntHashTable()
    for batch in np.array_split(keys[:40_000], 9):
        table.add(batch, batch + 1)
    assert len(table) == 40_000
    assert (table.get(keys[:40_000]) == keys[:40_000] + 1).all()
    assert (table.get(keys[40_000:]) == IntHashTable.MISSING).all()


def test_slices_cover_all_rows_without_splitting_oversized_row():
    assert list(cuts(np.array([4, 4, 4, 50, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert list(cuts(np.array([], int), 10)) == []

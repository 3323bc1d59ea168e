import numpy as np
import pyarrow as pa

from starmart.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, find_words, hash_words, portions, texts_of
from tests.llm.texts import ALPHANUMERIC_WORDS, ODD_TEXTS, WHITE_SPACE_WORDS, made_up, words


def test_words_match_the_patterns_and_equal_words_have_equal_hashes():
    column = ODD_TEXTS + [made_up(i, 50) for i in range(20)] + ["\x1cA-b_C\x7f9é", "Ab aB"]
    texts = texts_of(pa.array(column))
    for separators, pattern in ((WHITE_SPACE, WHITE_SPACE_WORDS), (NOT_ALPHANUMERIC, ALPHANUMERIC_WORDS)):
        found = find_words(texts, separators)
        expected = [words(t, pattern) for t in column]
        assert np.diff(found.bounds).tolist() == list(map(len, expected))
        flat = [w for ws in expected for w in ws]
        by_hash = dict(zip(hash_words(texts.data, found).tolist(), flat))
        assert [by_hash[h] for h in hash_words(texts.data, found).tolist()] == flat
        assert len(by_hash) == len(set(flat))


def test_slices_of_a_column_and_portions():
    column = pa.array(["ab c", None, "d", "e f g"])
    found = find_words(texts_of(column[1:]), WHITE_SPACE)
    assert np.diff(found.bounds).tolist() == [0, 1, 3]
    assert portions(np.array([0, 5, 5, 20, 21]), 6) == [(0, 2), (2, 3), (3, 4)]
    assert portions(np.array([0])) == []

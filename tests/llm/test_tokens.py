import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import packing, token_files, tokens
from starmart.llm.words import texts_of
from tests.llm.texts import ODD_TEXTS, made_up, with_odd_columns

TEXTS = ODD_TEXTS + ["a  b \n c", "tab\t\tz  \n q\u0085 \u0085b", "x　 \ny’s don't", "<|endoftext|> hi"] + [made_up(i, 300) for i in range(12)]


def _expected(name: str, end: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [x.ids + [end] for x in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_token_files_hold_the_ids_in_order_of_document(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(with_odd_columns(spark, list(enumerate(TEXTS))[::-1]), path, tokenizer)
    stored = token_files.read_token_files(spark, path)
    expected = _expected(token_files.TOKENIZER_FILE, token_files.END_ID)
    assert [list(r.ids) for r in stored.orderBy("doc_id").collect()] == expected
    starts = [r.start for r in token_files.document_starts(stored).orderBy("doc_id").collect()]
    assert starts == [sum(map(len, expected[:i])) for i in range(len(expected))]
    assert [list(r.ids) for r in stored.where("doc_id = 7").collect()] == [expected[7]]


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_sequences_hold_each_document_once(spark, capacity):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    docs = with_odd_columns(spark, list(enumerate(TEXTS)))
    rows = packing.pack(docs, tokenizer, capacity).orderBy("doc_id", "piece").collect()
    ids, ends = {}, {}
    for r in rows:
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        assert len(r.ids) == 4 * r.length and r.start == capacity * r.piece and 0 < r.length <= capacity
    assert [ids[i] for i in range(len(TEXTS))] == _expected(packing.TOKENIZER_FILE, packing.END_ID)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity
    assert packing.pack(docs.limit(0), tokenizer, capacity).count() == 0


def test_complements_of_up_to_three_pieces_fill_sequences_exactly():
    assert packing.plan({60: 2, 40: 2}, 100) == [((60, 40), 2)]
    assert packing.plan({50: 3, 30: 1, 20: 1}, 100) == [((50, 50), 1), ((50, 30, 20), 1)]
    assert packing.plan({40: 5, 30: 5, 20: 5, 10: 5}, 100)[0][0] == (40, 40, 20)
    assert packing.plan({100: 7}, 100) == [((100,), 7)]
    assert packing.plan({}, 100) == []


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_every_piece_and_few_sequences(seed):
    random = np.random.default_rng(seed)
    lengths = {int(x): int(n) for x, n in zip(random.integers(1, 2049, 300), random.integers(1, 5000, 300))}
    patterns = packing.plan(lengths)
    used = {}
    for pattern, times in patterns:
        assert sum(pattern) <= packing.CAPACITY and times > 0
        for length in pattern:
            used[length] = used.get(length, 0) + times
    assert used == lengths
    # Lengths over half a sequence can't share one, which bounds any packing from below as well.
    least = max(-(-sum(k * n for k, n in lengths.items()) // 2048), sum(n for k, n in lengths.items() if k > 1024))
    assert sum(times for _, times in patterns) <= 1.12 * least + 1


def test_new_pieces_are_encoded_few_at_a_time(monkeypatch):
    monkeypatch.setattr(tokens, "LEARNED_PIECES", 7)
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    encode, marks = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda texts: marks.extend(t.count(tokens.MARK) for t in texts) or encode(texts))
    ids, bounds = encoder.encode(texts_of(pa.array(TEXTS)), packing.END_ID)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == _expected(packing.TOKENIZER_FILE, packing.END_ID)
    assert max(marks) <= 7


@pytest.mark.parametrize("module", [packing, token_files])
def test_only_the_model_is_asked_for_words_that_the_tokenizer_keeps_whole(monkeypatch, module):
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], module.TOKENIZER_FILE))
    encode, whole = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda texts: whole.extend(texts) or encode(texts))

    def ids(text: str) -> list[int]:
        whole.clear()
        found, _ = encoder.encode(texts_of(pa.array([text])), module.END_ID)
        return found.tolist()

    expected = lambda text: encoder.tokenizer.encode(text, add_special_tokens=False).ids + [module.END_ID]
    plain = " Plain WORDS éléphant größer слово 日本語"
    assert ids(plain) == expected(plain) and not any("lain" in x for x in whole)
    split = " İstanbul other words"  # in small letters, the first has a sign after its i
    assert ids(split) == expected(split)

import os
import zlib

import numpy as np
import pytest

from graphloom.llm.token_shards import VOCABULARY, Encoder, WaveletMatrix, read_shards, write_shards
from tests.llm.conftest import prose


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(3).integers(0, 900, 777).astype(np.uint32)
    built = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.load(built.n, built.planes.tobytes(), built.ones.tobytes())
    assert (matrix.ids() == ids).all()
    plain = ids.tolist()
    assert [matrix.access(k) for k in range(0, 777, 31)] == plain[::31]
    for value in (*plain[:20], 901, 5000):
        assert matrix.count(value) == plain.count(value)
        assert matrix.rank(value, 400) == plain[:400].count(value)
        places = [k for k, v in enumerate(plain) if v == value]
        assert [matrix.select(value, k) for k in range(len(places))] == places
        with pytest.raises(IndexError):
            matrix.select(value, len(places))
    assert WaveletMatrix.build(np.zeros(64, np.uint32)).ids().tolist() == [0] * 64


def test_files_hold_what_the_vocabulary_gives(spark, make_docs, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts = [*odd_texts, "it's <|endoftext|>x\r\n a\x1cb\u0085 é İ"]
    write_shards(make_docs(texts), str(tmp_path / "a"), shard_ids=500)
    found = sorted(read_shards(spark, str(tmp_path / "a")).collect())
    start = 0
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[k]) == (k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    write_shards(make_docs(texts).limit(0), str(tmp_path / "b"))
    assert read_shards(spark, str(tmp_path / "b")).count() == 0
    write_shards(make_docs(["a", "b", "c"], doc_id=[None, 7, 7]), str(tmp_path / "c"))
    assert [r["start"] for r in sorted(read_shards(spark, str(tmp_path / "c")).collect(), key=lambda r: r["start"])] == [0, 2, 4]


def test_words_split_where_the_vocabulary_splits_them():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = ["aİ! İ, Aß#", "well%%% (really)] it's) <|endoftext|>. x'", "क़* ΑΣ; 3) é&", "plain Words, only", "ÀÉÎÕÜ Þÿß, ×a÷ Straße. e\u0301a naïve).", "слово, ΣΑΣ ǅ ﬁn"]
    expected = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert [i.tolist() for i in Encoder(path).encode(texts)] == expected


def test_forgetting_words_changes_nothing():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    small, large = Encoder(path, remembered=2), Encoder(path)
    for texts in (["one two three", None], ["four two one", ""], ["one"]):
        assert [i.tolist() for i in small.encode(texts)] == [i.tolist() for i in large.encode(texts)]


def test_a_word_is_remembered_once_for_all_its_capitals_and_endings():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    list(encoder.encode(["Word word. WORD,", "word\nWord!?"]))
    assert set(encoder.known) == {"word"}


def test_texts_in_several_parts(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = ["", prose(1, 300), None, "a b", prose(2, 20), ""]
    whole = [i.tolist() for i in Encoder(path).encode(texts)]
    monkeypatch.setattr("graphloom.llm.token_shards.PART_BYTES", 50)
    assert [i.tolist() for i in Encoder(path).encode(texts)] == whole
    assert list(Encoder(path).encode([])) == []


def test_every_latin_letter_is_spelled_as_the_vocabulary_does():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    letters = [chr(c) for c in range(0x250) if chr(c).isalpha()]
    texts = [f"{a}{b} x{a}. {b}" for a, b in zip(letters, letters[::-1], strict=True)]
    expected = [found.ids for found in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for i in Encoder(path).encode(texts)] == expected

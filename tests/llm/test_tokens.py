import hashlib
import json
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from visitstar.llm import byte_pairs, token_blocks

from .samples import documents


@pytest.fixture(scope="module")
def tokenizer_json():
    return byte_pairs.read_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def encoder(tokenizer_json):
    return byte_pairs.BytePairEncoder(tokenizer_json)


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "Hello's wörld 12 ab<|endoftext|>cd\x1cz\u0085q\xa0x",
    "ΑΣ b̈ İ K ²³ ﬁ 漢字 👍🏽 ́x",
    "the" * 4000,
    "word " * 3000,
]


@settings(max_examples=150, deadline=None)
@given(text=st.text(max_size=60) | st.text("aethinorsé' 1", max_size=300))
def test_ids_and_text_equal_the_library(encoder, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert list(encoder.stream(text)) == ids
    assert byte_pairs.decode(encoder, ids) == library.decode(ids, skip_special_tokens=False)


def test_vocabulary_is_held_once(encoder):
    assert encoder.rules.get_vocab_size() == 0
    assert len(encoder.ids) > 40_000


def test_windows_of_a_long_word_give_the_same_ids(encoder, library):
    rng = random.Random(5)
    for _ in range(5):
        word = "".join(rng.choice(["th", "in", "e", "an", "ing", "s", "q"]) for _ in range(2000))
        ids = library.encode(word, add_special_tokens=False).ids
        assert list(encoder.stream_word(word)) == list(encoder.stream_word(word, window=1)) == ids
    word = word * 5
    assert list(encoder.stream_word(word)) == library.encode(word, add_special_tokens=False).ids


def test_readable_text_comes_back(encoder):
    ids = encoder.stream("größe 漢字 ok")
    assert byte_pairs.decode(encoder, ids, readable=True).strip() == "größe 漢字 ok"


def test_encode_and_decode_digests(spark, tokenizer_json, library):
    got = byte_pairs.encode_and_decode(documents(spark, ODD_TEXTS), tokenizer_json).collect()
    for row in got:
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == len(ODD_TEXTS)


def test_each_tokenizer_file_gives_its_own_ids(spark, tokenizer_json, tmp_path):
    # Made up for the test: the same vocabulary with the ids of two words exchanged.
    spec = json.loads(tokenizer_json)
    vocabulary = spec["model"]["vocab"]
    vocabulary["the</w>"], vocabulary["and</w>"] = vocabulary["and</w>"], vocabulary["the</w>"]
    texts = documents(spark, ["the end", "and so on"])
    for number, used in enumerate([tokenizer_json, json.dumps(spec)]):
        ids = Tokenizer.from_str(used).encode("the end", add_special_tokens=False).ids
        coded = {r.doc_id: r.ids_sha256 for r in byte_pairs.encode_and_decode(texts, used).collect()}
        assert coded[0] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        path = str(tmp_path / str(number))
        token_blocks.write_token_blocks(texts, path, used, 49408, end_id=1)
        assert token_blocks.read_token_range(spark, path, 0, len(ids)).tolist() == ids


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17])
def test_packed_ids_unpack_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 999)
    data = token_blocks.pack(ids, bits)
    assert len(data) == -(-999 * bits // 8)
    assert (token_blocks.unpack(data, bits, 0, 999) == ids).all()
    assert (token_blocks.unpack(data, bits, 123, 400) == ids[123:523]).all()


def test_stored_documents_read_back(spark, tokenizer_json, library, tmp_path):
    keys = [9, 3, 5, 1, 0, 7, 2]
    docs = documents(spark, ODD_TEXTS, ids=keys).repartition(3)
    path = str(tmp_path / "blocks")
    token_blocks.write_token_blocks(docs, path, tokenizer_json, 49408, end_id=1, block_tokens=1000)
    got = {r.doc_id: r for r in token_blocks.read_token_documents(spark, path).collect()}
    stream = []
    for key, text in sorted(zip(keys, ODD_TEXTS)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[key].start, got[key].n_tokens) == (len(stream), len(ids))
        assert got[key].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        stream += ids
    assert len(got) == len(keys)
    assert token_blocks.read_token_range(spark, path, 900, 3000).tolist() == stream[900:3900]

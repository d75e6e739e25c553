from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from shoplens.llm import bpe, piece_counts
from shoplens.llm.corpus import portions

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    signs = "  \n\t\r\x1c\x85 ​.,'s'llabcdetheing0123½²ñéßſ漢́😀"
    made = ["".join(draw.choice(signs) for _ in range(draw.randrange(50))) for _ in range(3000)]
    return [*made, "", " ", "a" * 3000, " " * 2000 + "x", "<|endoftext|>", "a<|endoftext|><|endoftext|> b <|endof", "=-" * 999]


def test_encoding_equals_the_tokenizer_library(texts):
    ours, theirs = bpe.Encoder(bpe.read_spec(PATH)), Tokenizer.from_file(PATH)
    decoder = bpe.Decoder(bpe.read_spec(PATH))
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        packed = ours.encode(text)
        assert packed == b"".join(i.to_bytes(4, "little") for i in ids), text
        assert decoder.decode(bpe.np.frombuffer(packed, dtype="<u4")).decode() == theirs.decode(ids, skip_special_tokens=False)


def test_bytes_that_form_no_character_decode_to_a_replacement():
    decoder = bpe.Decoder(bpe.read_spec(PATH))
    first = Tokenizer.from_file(PATH).encode("漢", add_special_tokens=False).ids[:1]
    assert decoder.decode(bpe.np.array(first)).decode() == "�"


def test_documents_round_trip(odd, empty):
    tokens = bpe.encode_documents(odd, PATH, ("doc_id", "row_no"))
    found = bpe.decode_documents(tokens, PATH).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=repr) == sorted(((r.doc_id, r.text or "") for r in odd.collect()), key=repr)
    assert bpe.encode_documents(empty, PATH).count() == 0


def greedy(word, pieces, start):
    """Pieces of a word by trying the longest first; 1 if it can't be covered."""
    rest, count = start + word, 0
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if rest[:n] in pieces), 0)
        if not size:
            return 1
        rest, count = rest[size:], count + 1
    return count


@pytest.mark.parametrize("start", [b" ", b""])
def test_piece_counts_equal_greedy_matching(start):
    draw = random.Random(5)
    for _ in range(60):
        word = lambda most: bytes(draw.choice(b"abc") for _ in range(draw.randint(1, most)))
        pieces = {word(5) for _ in range(draw.randint(1, 12))} | {start + word(3) for _ in range(4)}
        counter = piece_counts.PieceCounter(pieces, start)
        for _ in range(100):
            tried = word(12)
            assert counter.count(tried) == greedy(tried, pieces, start), (pieces, tried)


def test_piece_counts_of_odd_rows(odd, empty):
    found = {r.doc_id: (r.n_words, r.n_pieces) for r in piece_counts.count_pieces(odd, PATH).collect()}
    assert found[3] == found[4] == found[5] == (0, 0) and found[1] == (4, 4) and found[7] == (30_000, 30_000)
    assert piece_counts.count_pieces(empty, PATH).count() == 0


def test_text_without_spaces_is_not_remembered():
    draw = random.Random(5)
    # Made-up paragraphs of 700 signs, and one very long text.
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(700)) for _ in range(500)]
    texts += ["".join(texts) * 2, f"some words {texts[0]} and more", f"two  gaps {texts[1]}"]
    encoder, theirs = bpe.Encoder(bpe.read_spec(PATH)), Tokenizer.from_file(PATH)
    counter = piece_counts.PieceCounter(set(encoder.ids))
    for text in texts:
        assert bpe.np.frombuffer(encoder.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids
        assert counter.count_all(text.encode().split()) == sum(map(counter.count, text.encode().split()))
    assert encoder.encode_again.cache_info().currsize + encoder.encode_spaced.cache_info().currsize < 20
    assert sum(map(len, counter.memory)) < 100


def test_portions_hold_a_bounded_number_of_bytes():
    mb = 1 << 20
    sizes = [0] * 600 + [10 * mb, 10 * mb, 40 * mb, 1, 16 * mb, 0]
    found = list(portions(bpe.np.array(sizes)))
    assert found == [(0, 512), (512, 89), (601, 1), (602, 1), (603, 1), (604, 2)]
    assert list(portions(bpe.np.array([], dtype="int32"))) == []

import os
import random

import numpy as np
import pytest
from corpus_rows import clashing, documents
from sentencepiece import SentencePieceProcessor

from lendsight.llm import pieces


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_by_marked_word_equal_those_of_whole_texts(piece_model):
    codec, whole = pieces.PieceCodec(piece_model), SentencePieceProcessor(model_file=piece_model)
    assert codec.by_word
    rng = random.Random(5)
    # Made-up text of characters that tokenizers treat in special ways.
    parts = [*"   \n\t\r\x00\x0b▁　\xa0.,'ａéßﬁ漢字🎉", "the", "<s>", "</s>", "it's", "Über", "é", "word" * 20]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(4000)]
    texts += ["", " ", "  ", " " * 70_000, "a" * 30_000, "a " * 30_000]
    for text, ids in zip(texts, codec.encode(texts)):
        want = whole.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:50]
        assert codec.decode([ids]) == [whole.decode(want)]


def test_whole_texts_are_segmented_where_pieces_may_cross_words(piece_model):
    codec = pieces.PieceCodec(piece_model)
    by_word = codec.encode(["some words  here "])
    codec.by_word = False
    assert codec.encode(["some words  here "]) == by_word


def test_the_table_of_words_is_bounded(piece_model, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 10)
    codec = pieces.PieceCodec(piece_model)
    want = [codec._whole(f"word{i} " + "x" * 100) for i in range(50)]
    got = [codec.encode([f"word{i} " + "x" * 100])[0][4:-4] for i in range(50)]
    assert got == want
    assert len(codec.table) <= 12 and max(map(len, codec.table)) < 50


def test_encoded_documents_decode_to_their_texts(spark, piece_model):
    docs = clashing(documents(spark), "ids", "decoded")
    docs = docs.unionByName(docs.where("doc_id < 9"))
    got = pieces.decode_pieces(pieces.encode_pieces(docs, piece_model), piece_model)
    both = pieces.encode_pieces(docs, piece_model, decoded=True)
    assert got.count() == docs.count() and sorted(map(repr, got.collect())) == sorted(map(repr, both.select(*got.columns).collect()))
    assert got.where("decoded != coalesce(text, '')").count() == 0
    assert pieces.encode_pieces(docs.limit(0), piece_model).count() == 0

from __future__ import annotations

import os
import random

import pytest

from roadflow.llm.pieces import MARK, PieceModel, Transducer, encode_pieces, read_model

# made-up texts with odd spacing, rare scripts and control characters
TEXTS = ["", " ", "  two  spaces ", "tab\there\nand\r\nlines\n", "naïve café – déjà", "漢字かな交じり文", "🙂🙂 ok", "\x00\x7f",
         "aaaaaaaaaaaaaaaaaaaaaa", "Thhaen THE!! thtion### of%%%", "don't  stop", "x" * 5000, "a b" * 3000, "ﬁ ½ №"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_s(model_path):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    transducer = Transducer(read_model(model_path))
    rng = random.Random(3)
    words = "the and tion ing er Straße ción être ouen thndhain , . ! '' \n  ## 12 3 Ab".split(" ")
    texts = TEXTS + ["".join(rng.choice(words) + rng.choice(["", " ", "  "]) for _ in range(60)) for _ in range(300)]
    for text in texts:
        ids = transducer.encode(text)
        assert ids.tolist() == library.encode(text), text[:80]
        assert transducer.decode(ids) == text


def test_unigram_model_takes_the_most_likely_path():
    pieces = (("", 0.0), (MARK, -2.0), ("a", -2.0), ("b", -2.0), ("ab", -3.0), ("aba", -3.5), ("ba", -3.9))
    transducer = Transducer(PieceModel(pieces, (), 0, merges=False, dummy_prefix=True))
    assert transducer.encode("abab").tolist() == [1, 5, 3]
    assert transducer.encode("a?").tolist() == [1, 2, 0]


def test_documents(make_docs, model_path):
    texts = [None, *TEXTS]
    got = {r[0]: r for r in encode_pieces(make_docs([(i, t, None, None) for i, t in enumerate(texts)]), model_path).collect()}
    assert [got[i]["decoded"] for i in range(len(texts))] == texts
    assert got[0]["piece_ids"] is None and got[1]["piece_ids"] == []
    assert encode_pieces(make_docs([]), model_path).count() == 0

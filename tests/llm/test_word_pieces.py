"""Ids must equal those of the ``tokenizers`` library on whole texts; the texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roadflow.llm.word_pieces import ChunkEncoder, content_cuts, encode_words

ODD = [None, "", " ", "\n", "a  b\t\tc\r\nd", "Σίσυφος ΣΑΣ İstanbul", "café ́ x 1́, é, ﬁ", "<|startoftext|>a b<|endoftext|>",
       "<|start oftext|> we'll I'LL o's 's", "a\x1cb\x85c d\x00e\x7f", "你好世界" * 3000, "𝄞" * 5000, "no-spaces" * 3000, " " * 9000, "x" * 20000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzABCÄÖéñ'.,0123"
    shared = " ".join("".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(6000))
    out = list(ODD)
    for _ in range(30):
        start = rng.randrange(20_000)
        out.append("".join(rng.choices(letters + " \n", k=rng.randint(0, 9000))) + shared[start:start + rng.randint(0, 20_000)])
    return out + ["word " * 200_000, shared, shared]


def test_ids_and_text_equal_the_library(make_docs, path):
    library = Tokenizer.from_file(path)
    rows = texts()
    got = {r["doc_id"]: r for r in encode_words(make_docs([(i, t, "en", None) for i, t in enumerate(rows)]), path).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids, (i, (text or "")[:50])
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_cuts_anywhere_are_repaired(path):
    coder, library = ChunkEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    text = "It's the <|endoftext|> reader's  turn,\nisn't it? 12345 plain words follow each other"
    want = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    rng = random.Random(1)
    for _ in range(300):
        assert coder.encode(text.encode(), sorted(rng.sample(range(1, len(text)), rng.randint(0, 12)))) == want


def test_shared_passages_are_cut_alike():
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=60_000))
    cuts = [set(x["ends"]) for x in content_cuts(pa.array([passage, "some words before " + passage])).to_pylist()]
    assert len(cuts[0]) > 10 and {c + 18 for c in cuts[0]} <= cuts[1]


def test_other_tokenizers_are_refused(path):
    with pytest.raises(ValueError):
        ChunkEncoder(open(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"), encoding="utf-8").read())


def test_empty_table_and_repeated_ids(make_docs, path):
    assert encode_words(make_docs([]), path).count() == 0
    assert encode_words(make_docs([(1, "a", "en", None), (1, "a", "en", None), (None, "b", "en", None)]), path).count() == 3

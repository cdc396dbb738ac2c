import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.odd_rows import odd_documents
from tidings.llm import token_counts
from tidings.llm.token_counts import _splitter, character_kinds, count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def test_pre_tokens_are_the_tokenizers_own(tokenizer):
    whole, split = Tokenizer.from_str(tokenizer), _splitter(character_kinds(), [])
    rng = random.Random(5)
    signs = [c for c in map(chr, (rng.randrange(0x110000) for _ in range(2000))) if not 0xD800 <= ord(c) < 0xE000]
    signs += list(" \n\t'ast1!é 　\x1c\x85rvelmd''  ") * 200
    for _ in range(4000):
        text = "".join(rng.choices(signs, k=rng.randrange(25)))
        assert split(text) == [text[i:j] for _, (i, j) in whole.pre_tokenizer.pre_tokenize_str(text)]


@pytest.mark.parametrize("held", [250_000, 3])
def test_counts_equal_the_tokenizers(spark, tables, tokenizer, monkeypatch, held):
    monkeypatch.setattr(token_counts, "MOST_HELD", held)
    odd = ["a<|endoftext|> b <|endoftext|>", "<|endoftext|><|endoftext|>", "it's they'll 'twas  \n x", "é" * 5000, "日本語 🙂"]
    docs = odd_documents(spark, odd).select("doc_id", "text", "key", "row")
    docs = docs.unionByName(spark.read.parquet(f"{tables}/sf0.001/documents.parquet").select("doc_id", "text"), True)
    whole = Tokenizer.from_str(tokenizer)
    want = [
        (r.doc_id, len((r.text or "").encode()), len(whole.encode(r.text or "", add_special_tokens=False).ids))
        for r in docs.collect()
    ]
    got = count_tokens(docs, tokenizer)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert count_tokens(docs.limit(0), tokenizer).count() == 0


def test_other_tokenizers_are_refused(spark):
    with open(os.path.join(os.path.dirname(PATH), "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="byte-level"):
            count_tokens(odd_documents(spark), file.read())

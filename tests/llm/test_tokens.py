"""Encoding against the tokenizers library, and token files read back."""

import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from postlens.llm import bpe_automaton, token_files
from postlens.llm.tokenizers import PlainWords, load, tokenizer_json
from postlens.session import scratch_path

ALPHABETS = ["ab", "aaaab", "the inger", "αΣσς İıéÉ", "0123 a", "'sd te", "</w>a ", "!?.,- a", "日本語 a😀", "ſK ﬁ́e",
             " \n\x1c\x1f\x85\u3000a", "\r\n  x", "Ab,.! ", "éñİ.,:; Ü"]


def _texts(n):
    rng = random.Random(1)
    texts = ["".join(rng.choices(rng.choice(ALPHABETS), k=rng.randrange(25))) for _ in range(n)]
    return texts + ["a<|endoftext|>B <|startoftext|>", "<|endoftext|>"]


def test_automaton_matches_the_library(tokenizers):
    definition = tokenizer_json("word_bpe_49k.json", tokenizers)
    codec, library = bpe_automaton.codec(definition), load(definition)
    for text in _texts(4000):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert packed == struct.pack(f"<{len(ids)}I", *ids), text
        assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_encoding_odd_and_no_rows(odd_docs, no_docs, tokenizers):
    definition = tokenizer_json("word_bpe_49k.json", tokenizers)
    got = {r["doc_id"]: r["n_tokens"] for r in bpe_automaton.encode_documents(odd_docs, definition).collect()}
    assert got[2] == got[3] == got[4] == 0 and got[5] == got[8] > 0 and len(got) == 8
    assert bpe_automaton.encode_documents(no_docs, definition).count() == 0


def test_few_remembered_words_give_the_same_ids(odd_docs, tokenizers):
    definition = tokenizer_json("word_bpe_49k.json", tokenizers)
    few, many = (sorted(bpe_automaton.encode_documents(odd_docs, definition, n).collect()) for n in (2, 0))
    assert few == many


def test_forgetting_words_keeps_the_codec_usable(tokenizers):
    codec = bpe_automaton.codec(tokenizer_json("word_bpe_49k.json", tokenizers))
    before = codec.encode("unforgettable words")
    codec.forget()
    assert not codec.words and codec.encode("unforgettable words") == before


def test_marks_behind_a_word_make_no_new_word(tokenizers):
    definition = tokenizer_json("byte_bpe_50k.json", tokenizers)
    library, encode = load(definition), token_files._text_encoder(definition, "<u2")
    pieces = token_files._splitter(PlainWords(library))
    assert pieces("sun!!! sun*** sun-rise, don't\n é9") == [
        "sun", "!!!", " sun", "***", " sun", "-rise,", " don't", "\n", " é", "9"]
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(rng.choice(["ab'st-, ", "é_9!& \n", "aб́.(' "]), k=rng.randrange(20)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encode(text) == struct.pack(f"<{len(ids)}H", *ids), text


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_round_trip(spark, odd_docs, tokenizers, end_id):
    definition = tokenizer_json("byte_bpe_50k.json", tokenizers)
    texts = [(i * 3, t) for i, t in enumerate(_texts(300), 10)]
    random.Random(2).shuffle(texts)
    docs = spark.createDataFrame(texts, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    folder = scratch_path(spark, "test-tokens")
    token_files.write(docs, folder, definition, end_id)
    got = token_files.read(spark, folder).orderBy("doc_id").collect()
    start = 0
    for (doc, text), r in zip(sorted(texts + [tuple(x) for x in odd_docs.select("doc_id", "text").collect()],
                                     key=lambda x: x[0]), got, strict=True):
        ids = load(definition).encode(text or "", add_special_tokens=False).ids + [end_id]
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids"]) == (doc, start, len(ids), ids)
        assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_token_files_without_rows_or_ids(spark, no_docs, odd_docs, tokenizers):
    definition = tokenizer_json("byte_bpe_50k.json", tokenizers)
    for docs, n in ((no_docs, 0), (odd_docs.withColumn("doc_id", F.lit(None).cast("long")), 8)):
        folder = scratch_path(spark, "test-tokens")
        token_files.write(docs, folder, definition)
        got = token_files.read(spark, folder, with_ids=False).collect()
        assert len(got) == n and all(r["doc_id"] is None for r in got)

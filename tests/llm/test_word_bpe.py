"""Token ids and decoded texts against the library that the vocabulary is made for."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wikisift.llm import word_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " \n\t ", "xxx", "aaaaaaaa" * 50, "a<|startoftext|>b <|endoftext|><|endoftext|>", "<|ENDOFTEXT|>",
       "it's I'LL don't", "É é ǆ İ ẞ ΣΑΣ", "a b c\x1cd\x85e\x0bf", "12345 ١٢", "長い文章です。" * 30, "\x00\x01",
       "👩‍👩‍👧 ok", "word " * 30000, "-" * 5001]


def _random_texts():
    rng = random.Random(2)
    letters = [chr(c) for c in [*range(0x250), *range(0x300, 0x340), *range(0x1100, 0x1110), 0xac00, 0x1f600]] + [" "] * 150
    return ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(2000)]


def test_ids_and_texts_are_those_of_the_library(spark):
    texts = ODD + _random_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string").repartition(3) \
        .withColumn("ids", word_bpe.token_ids(F.col("text"), VOCABULARY)) \
        .withColumn("decoded", word_bpe.token_text(F.col("ids"), VOCABULARY)).collect()
    library = Tokenizer.from_file(VOCABULARY)
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want, row.text
        assert row.decoded == library.decode(want, skip_special_tokens=False), row.text


def test_pieces_and_a_full_cache_change_nothing():
    file = open(VOCABULARY, encoding="utf-8").read()
    texts = ODD + _random_texts()[:200]
    small, large = word_bpe.WordBpe(file, cache_bytes=1000), word_bpe.WordBpe(file)
    assert list(small.encode(texts, piece=10)) == list(large.encode(texts))


def test_an_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "text string").select(word_bpe.token_ids(F.col("text"), VOCABULARY))
    assert empty.count() == 0 and empty.collect() == []
    assert spark.range(1).select(word_bpe.token_text(F.lit(None).cast("array<int>"), VOCABULARY)).first()[0] is None

"""Token ids against the tokenizers library, and the exact round trip."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from starmart.llm.bpe import Encoder, Vocabulary, compile_lexicon, decode, encode, look_up, token_digests
from starmart.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def odd_texts():
    """Made-up texts with unusual spacing, scripts, special tokens and lengths."""
    dice = random.Random(1)
    pieces = ["a", "Zoë's", " ", "  ", "\n", "\t", " ", "　", "\x1c", "᠎", "'ll", "12", "½", "漢字", "🙂", "<|endoftext|>",
              "...", "don't", "՘", "\U000187f8x", "\r\n", "naïve", "\u0000", "ﬁ", "é"]
    texts = ["".join(dice.choices(pieces, k=dice.randrange(1, 30))) for _ in range(400)]
    return [*texts, "", "ab" * 5000, "the " * 3000, " lead", "trail ", "x\ny z"]


def test_ids_equal_the_library(library):
    encoder, texts = Encoder(Vocabulary(PATH)), odd_texts()
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_lexicon_finds_exactly_its_words():
    dice = random.Random(2)
    entries = {bytes(dice.choices(b"abc", k=dice.randrange(1, 8))): dice.choices(range(50), k=dice.randrange(1, 4)) for _ in range(300)}
    others = [w for n in range(6) for w in (bytes(dice.choices(b"abcd", k=n)) for _ in range(50)) if w not in entries]
    assert look_up(compile_lexicon(entries), [*entries, *others]) == [*entries.values(), *[None] * len(others)]
    assert look_up(compile_lexicon({}), [b"a"]) == [None]


def test_round_trip_with_nulls_and_clashing_columns(spark):
    rows = [(i, t) for i, t in enumerate([*odd_texts(), None])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as word", "2 as n")
    found = encode(frame, PATH).withColumn("again", decode(spark, PATH)).select("doc_id", "again").collect()
    assert dict(map(tuple, found)) == {i: t or "" for i, t in rows}
    assert encode(frame.limit(0), PATH).count() == 0


def test_documents_digests(spark, odd_dir, library):
    rows = {r.doc_id: r.text or "" for r in read_table(spark, odd_dir, "documents").collect()}
    for row in token_digests(spark, odd_dir).collect():
        ids = library.encode(rows[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()

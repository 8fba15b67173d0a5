"""Base scores against a plain computation; the model against letter frequencies on held-out texts."""

from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.context_mixing import END, SLOTS, Mixer, _runs, _spelled, _turns, _Words, document_scores, followers, score_texts
from starmart.sources.tables import read_table


def expected(rows):
    split = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in rows}
    held = {i: crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, words in split.items() if not held[i] for w in words)
    n, v = sum(counts.values()), len(counts)
    return {
        i: (held[i], len(w), sum(counts[x] > 0 for x in w), n, pytest.approx(sum(log10((counts[x] + 1) / (n + v + 1)) for x in w)))
        for i, w in split.items()
    }


def test_documents_match_plain_counts_and_model_beats_letter_frequencies(spark, odd_dir):
    found = document_scores(spark, odd_dir).collect()
    rows = [(r.doc_id, r.text) for r in read_table(spark, odd_dir, "documents").collect()]
    want = expected(rows)
    assert len(found) == len(rows)
    assert all((r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) == want[r.doc_id] for r in found)
    held = [r for r in found if r.held_out]
    assert all(r.score < 0 for r in found)
    text = np.frombuffer("".join(t or "" for i, t in rows if want[i][0]).lower().encode(), np.uint8)
    shares = np.bincount(text)[np.unique(text)] / len(text)
    by_letters = (shares * np.log10(shares)).sum() * len(text)
    assert sum(r.score for r in held) > 0.7 * by_letters


def test_repeated_rows_nulls_and_empty_tables(spark):
    rows = [(1, "a b"), (1, "a b"), (None, None), (2, "x" * 300_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as word", "3 as n")
    found = sorted(map(tuple, score_texts(frame, "doc_id = 2").select("doc_id", "held_out", "n_tokens", "n_known").collect()), key=str)
    assert found == [(1, False, 3, 3), (1, False, 3, 3), (2, True, 2, 1), (None, False, 1, 1)]
    assert score_texts(frame.limit(0), "true").count() == 0


def test_word_probabilities_sum_to_at_most_one():
    mixer = Mixer(np.random.default_rng(1).integers(0, 9, SLOTS * 2).astype(np.float32))
    first = [bytes([a]) for a in range(256) if a not in b" \n"]
    assert 0 < (10 ** mixer.score([*first, b"\n"])).sum() < 1


def test_words_that_begin_alike_score_as_if_alone():
    mixer = Mixer(np.random.default_rng(1).integers(0, 9, SLOTS * 2).astype(np.float32))
    words = [b"\n", b"a", b"an", b"and", b"band", b"ban", b"an", b"x" * 5000]
    assert mixer.score(words) == pytest.approx([mixer.score([word])[0] for word in words])


def test_fluent_text_scores_above_its_shuffled_words(spark):
    # Made-up sentences; the two held-out texts hold the same words.
    learned = ["the cat sat on the mat", "the dog sat on the rug", "a cat lay on the mat"] * 40
    held = ["the cat sat on the mat", "mat the the on sat cat"]
    frame = spark.createDataFrame(enumerate([*held, *learned]), "doc_id long, text string")
    fluent, shuffled = (r.score for r in score_texts(frame, "doc_id < 2").filter("held_out").orderBy("doc_id").collect())
    assert shuffled < fluent - 3 and fluent < 0


def test_next_words_share_one_probability():
    known = {END: (50, -1.0), b"a": (900, -0.5), b"b": (30, -0.7), b"c": (2, -1.2)}
    pairs = [(b"a", b"a", 600), (b"a", b"b", 299), (b"b", b"c", 2), (b"c", b"a", 2), (END, b"a", 50)]
    spelled = {w: 10**score for w, (_, score) in known.items()}
    for found in followers(pairs, known).values():
        assert sum(p * 10 ** found.words.get(w, found.others) for w, p in spelled.items()) < 1
        assert all(p * 10 ** found.words.get(w, found.others) > 0 for w, p in spelled.items())


def test_spelling_of_new_words_depends_on_the_words_before(spark):
    # Made-up words: z follows words that end in q, b those that end in m; nearly every word occurs once.
    draw = np.random.default_rng(5).choice(list("acdefghijklnoprstu"), (3000, 6))
    learned = ["".join([*a[:3], "q z" if i % 2 else "m b", *a[3:]]) for i, a in enumerate(draw)]
    held = ["tvuq zxvy tvum bxvy", "tvuq bxvy tvum zxvy"]
    frame = spark.createDataFrame(enumerate([*held, *learned]), "doc_id long, text string")
    as_learned, swapped = (r.score for r in score_texts(frame, "doc_id < 2").filter("held_out").orderBy("doc_id").collect())
    assert swapped < as_learned - 1


def test_texts_cut_into_runs_are_spelled_as_whole():
    mixer = Mixer(np.random.default_rng(1).integers(0, 9, SLOTS * 2).astype(np.float32))
    text = b"at a cab of an old man \n\nof it \nx \n"
    whole = mixer.spell(text)
    assert np.concatenate([mixer.spell(*run) for run in _runs(text, 4)]) == pytest.approx(whole)
    assert whole[-5:-2] == pytest.approx(mixer.spell(b"of it \n"))  # other texts don't matter
    assert whole[2] != pytest.approx(mixer.spell(b"cab ")[0])  # the words before do


def test_each_context_is_looked_up_once_for_each_byte_after_it():
    line = b"an old man and an old cat \n"
    text = line * 50
    turns = _turns(_spelled(text))
    for k, found in enumerate(turns[:-1], 1):  # texts begin without the one before
        assert found.slots.shape[1] == len({line[max(0, i - k) : i + 1].rjust(k + 1, b"\0") for i in range(len(line))})
    assert all(np.packbits(t.bits, axis=0)[0][t.at].tobytes() == text for t in turns)


def test_words_are_split_at_ascii_white_space_only():
    texts = [None, "", " \t\n", "A b\x0bC\x0c\rb ", "\u00c9T\u00c9\u00a0x\x1cy \u2003 \x00"]
    words = _Words.of(pa.array(texts))
    plain = [[*(t or "").encode().lower().split(), END] for t in texts]
    assert [words.different[i].as_py() for i in words.order] == [w for text in plain for w in text]
    assert words.sizes.tolist() == [len(text) for text in plain]
    assert words.running() == b"".join(b" ".join(text) for text in plain)

"""Aligned tokens against both tokenizers applied to whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmart.llm.bpe import Vocabulary
from starmart.llm.token_alignment import align_tokens, document_alignment, document_token_alignment, token_ends
from starmart.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_texts(texts):
    """Groups of each text by encoding it whole and cutting where decoded bytes of both end."""
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    a_bytes = Vocabulary(PATHS[0]).tokens
    for text in texts:
        if not text:
            yield []
            continue
        left = [(i, a_bytes[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [
            (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text)
        ]
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (left, right)):
            yield []
            continue
        groups, i, j = [], 0, 0
        while i < len(left):
            one, other = [left[i]], [right[j]]
            while (x := sum(len(t) for _, t in one)) != (y := sum(len(t) for _, t in other)):
                if x < y:
                    one.append(left[i + len(one)])
                else:
                    other.append(right[j + len(other)])
            groups.append(([k for k, _ in one], [k for k, _ in other]))
            i, j = i + len(one), j + len(other)
        yield groups


def expected(rows):
    found = [(key, groups) for (key, _), groups in zip(rows, whole_texts([text for _, text in rows]))]
    links = [[(a, b) for left, right in groups for a in left for b in right] for _, groups in found]
    counts = Counter(pair for linked in links for pair in set(linked))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    out = []
    for (key, groups), linked in zip(found, links):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            key, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(linked),
            sum(counts[p] == most[p[0]] for p in linked), sum(counts[p] for p in linked),
            hashlib.sha256(shown.encode()).hexdigest() if groups else "",
        ))
    return sorted(out, key=str)


def odd_texts():
    """Made-up texts with unusual spacing, scripts, markers and lengths."""
    dice = random.Random(5)
    pieces = ["a", "Zoë's", " ", "  ", "\n", "\t", " ", "　", "\x1c", "᠎", "'ll", "12", "½", "漢字", "🙂", "<|endoftext|>",
              "</s>", "<0x41>", "...", "don't", "՘", "\r\n", "naïve", "\u0000", "ﬁ", "é", "é", " the", " of", " and"]
    texts = ["".join(dice.choices(pieces, k=dice.randrange(1, 30))) for _ in range(400)]
    return [*texts, "", "ab" * 5000, "the " * 3000, " lead", "trail ", "x\ny z", " ", "marked ▁ word", "trail  \n", texts[5]]


@pytest.mark.parametrize("frequent", [1 << 20, 40])
def test_equals_whole_texts(spark, frequent):
    rows = [*enumerate(odd_texts()), (None, "no key"), (3, None), (3, "same key")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as pairs", "'x' as key")
    columns = ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = document_alignment(*align_tokens(frame, *PATHS), frequent).select(columns)
    for one, other in zip(sorted(map(tuple, found.collect()), key=str), expected(rows), strict=True):
        assert one == other


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert document_alignment(*align_tokens(none, *PATHS)).collect() == []


def test_ends_within_a_character():
    # Spans of three tokens cover one character of four bytes; the second and last tokens are clear.
    coarse, sizes = np.array([4, 4, 4, 5, 6]), np.array([1, 1, 2, 1, 1])
    assert token_ends(coarse, sizes).tolist() == [1, 2, 4, 5, 6]


def test_documents(spark, odd_dir):
    rows = [tuple(r) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_token_alignment(spark, odd_dir).collect()), key=str) == expected(rows)

"""Near-duplicate grouping against brute force over made-up texts."""

import random
from functools import partial

import pytest

from starmart.llm import links
from starmart.llm.jaccard_join import near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """class and number of links of every row that has a key, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    linked = [
        [j for j in range(len(rows)) if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        for i in range(len(rows))
    ]
    out = []
    for i, (key, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in linked[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out.append((key, min(rows[j][0] for j in seen), len(linked[i])))
    return sorted(out)


def made_up_texts():
    """Invented words: copies, near copies with a changed word, unrelated and odd texts."""
    dice = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        base = dice.choices(vocabulary, k=dice.choice([6, 40, 120, 300]))
        for copy in range(dice.choice([1, 2, 9])):
            words = list(base)
            for _ in range(copy % 4):
                words[dice.randrange(len(words))] = dice.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    rows += [(900, None), (901, ""), (902, "   "), (903, "two words"), (904, "Two  words"), (905, "two words")]
    return rows


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_groups_and_link_counts_match_brute_force(spark, block_rows, monkeypatch):
    monkeypatch.setattr(links, "linked_rows", partial(links.linked_rows, block_rows=block_rows))
    rows = made_up_texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as content", "3 as bucket")
    assert sorted(map(tuple, near_duplicates(frame).collect())) == brute_force(rows)


def test_rows_without_key_and_empty_tables(spark):
    frame = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(frame).collect()), key=str) == [(1, 1, 1), (1, 1, 1), (None, None, 0)]
    assert near_duplicates(frame.limit(0)).count() == 0

"""Token counts of made-up flat files against a plain split."""

import numpy as np

from starmart.llm.token_files import token_counts


def test_documents_across_blocks(spark, tmp_path):
    dice, expected = np.random.default_rng(1), []
    for name, size in {"a": 1000, "b": 7, "c": 0, "d": 14}.items():
        ids = dice.choice([9, 1, 2, 3], size, p=[0.1, 0.3, 0.3, 0.3]).astype(np.uint16)
        if name == "d":
            ids[:] = 5
        (tmp_path / f"{name}.bin").write_bytes(ids.tobytes())
        start, number = 0, 0
        for end in [*np.flatnonzero(ids == 9).tolist(), len(ids)]:
            if end < len(ids) or start < end:
                expected.append((name, number, start, end - start))
            start, number = end + 1, number + 1
    found = token_counts(spark, str(tmp_path), 9, block_tokens=7).collect()
    assert sorted((r.file.rsplit("/", 1)[-1][:-4], r.document, r.first_token, r.n_tokens) for r in found) == sorted(expected)


def test_no_files(spark, tmp_path):
    assert token_counts(spark, str(tmp_path), 9).count() == 0

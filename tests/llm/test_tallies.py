from collections import Counter

import numpy as np
from pyspark import TaskContext

from billdock.llm.corpus import text_bytes
from billdock.llm.tallies import join_by_block, materialize_blocks, tally, lookup_totals
from tests.llm.documents import make_documents_from_texts


def test_totals_are_exact_after_task_retries_and_blocks_are_not_shuffled(spark, capsys):
    rng = np.random.default_rng(0)
    vocabulary = rng.integers(-(2**63), 2**63, 500)
    keys_by_block = [
        vocabulary[rng.zipf(1.3, size) % 500].tolist() for size in (0, 1, 300, 2000)
    ] * 3

    def get_weighted_keys(block: dict) -> tuple[np.ndarray, np.ndarray]:
        if len(block["keys"]) == 300 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")
        return np.array(block["keys"], np.int64).view(np.uint64), np.full(
            len(block["keys"]), 3
        )

    texts_df = text_bytes(
        make_documents_from_texts(spark, ["a block of its own"] * len(keys_by_block))
    )
    blocks = materialize_blocks(
        texts_df,
        lambda batch: {"keys": [keys_by_block[batch["doc_id"][0].as_py()]]},
        "keys array<long>",
        1,
    )
    joined_df = join_by_block(
        blocks, tally(blocks, "totals", get_weighted_keys, 10_000, passes=2)
    )
    expected_counts = Counter(key for keys in keys_by_block for key in keys)
    owned_keys = []
    for row in joined_df.collect():
        keys = np.array(row["keys"], np.int64)
        totals = lookup_totals(keys.view(np.uint64), row.totals)
        assert totals.counts.tolist() == [3 * expected_counts[key] for key in keys]
        owned_keys.extend(keys[totals.owned])
    assert sorted(owned_keys) == sorted(expected_counts)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "hashpartitioning(home" not in plan

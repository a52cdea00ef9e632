"""Test the general-purpose operators against brute-force reference implementations."""

from collections import defaultdict
from fractions import Fraction
from itertools import product
from math import ceil
from random import Random

import pytest
from pyspark import TaskContext

from billdock.operators.components import connected_components, edges_by_key
from billdock.operators.concurrency import run_concurrently
from billdock.operators.edit_distance import candidate_pairs, edit_distance_join
from billdock.operators.fixed_width import Span, with_slices
from billdock.operators.joins import anti_join, semi_join
from billdock.operators.numbering import (
    next_id_above,
    next_negative_id,
    number_rows,
    offset_in_group,
    renumber,
)
from billdock.operators.quantiles import exact_quantiles
from tests.builders import make_df, values


def test_slices_use_character_offsets_for_multibyte_text(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in product(["ab  \t", "ab  é€🙂"], [0, 1, 130, 399, 700])
    ]
    spans = {
        f"f{i}": Span(rng.randint(-3, 600), rng.randint(-1, 40)) for i in range(40)
    }
    spans |= {"from_before": Span(-1, 5), "everything": Span(1, 2**31 - 1)}
    for row in with_slices(
        make_df(spark, text=[*texts, None]), "text", spans
    ).collect():
        for name, (start, length) in spans.items():
            expected_chars = [
                char
                for pos, char in enumerate(row.text or "", 1)
                if start <= pos < start + length
            ]
            assert row[name] == "".join(expected_chars).strip(" ")


def test_semi_and_anti_joins_treat_null_keys_as_unmatched(spark):
    df = make_df(spark, id=[1, 2, 3], key=["a", "b", None])
    keys_df = make_df(spark, key=["a", "a", None])
    assert values(semi_join(df, keys_df), "id") == [1]
    assert values(anti_join(df, keys_df), "id") == [2, 3]


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_ids_do_not_depend_on_partitioning(spark, spark_settings, partitions):
    spark_settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": partitions,
        }
    )
    keys = Random(2).sample(range(10_000), 500)
    numbered_df = number_rows(
        make_df(spark, key=keys).repartition(partitions),
        "id",
        order=["key"],
        first=-5,
        step=-1,
    )
    assert values(numbered_df, "key", "id") == list(
        zip(sorted(keys), range(-5, -505, -1))
    )


def test_unordered_ids_are_consecutive_and_stable_after_repartition(spark):
    numbered_df = number_rows(
        spark.range(300).toDF("key").repartition(40).filter("key > 270"), "id", first=10
    )
    assert values(numbered_df, "id") == list(range(10, 39))
    assert values(numbered_df, "key", "id") == values(
        numbered_df.repartition(3), "key", "id"
    )


def test_renumber_makes_sparse_duplicate_and_null_ids_consecutive(spark):
    old_ids = [None, 7, 7, -(2**62), 2**62, *range(0, 90_000, 300)]
    renumbered_df = renumber(
        make_df(spark, id=old_ids, row=list(range(len(old_ids)))).repartition(5),
        "id",
        first=10,
    )
    assert values(renumbered_df, "id") == list(range(10, 10 + len(old_ids)))
    assert values(renumbered_df, "row") == list(range(len(old_ids)))


def test_ids_stay_consecutive_when_task_retries_reorder_rows(spark):
    def fail_then_reverse(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield batch if is_first_attempt else batch[::-1]
            if is_first_attempt:
                raise OSError("lost for the test")

    numbered_df = number_rows(
        spark.range(60, numPartitions=3).mapInArrow(fail_then_reverse, "id long"),
        "number",
    )
    assert values(numbered_df, "id") == list(range(60)) and values(
        numbered_df, "number"
    ) == list(range(1, 61))


def test_group_offsets_continue_across_partitions(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.enabled": False})
    groups = ["a"] * 2 + ["hot"] * 200 + ["z"]
    numbered_df = number_rows(
        make_df(spark, group=groups, key=list(range(203))), "id", order=["group", "key"]
    )
    offsets_df = offset_in_group(numbered_df, "place", "id", ["group"])
    assert [offset for _, offset in values(offsets_df, "key", "place")] == [
        0,
        1,
        *range(200),
        0,
    ]


def test_next_ids(spark):
    assert [
        next_id_above(spark.range(*bounds)) for bounds in [(0, 0), (3, 8), (-9, -4)]
    ] == [1, 8, -4]
    assert [
        next_negative_id(spark.range(0), spark.range(start, 9)) for start in (9, 4, -6)
    ] == [-1, -1, -7]


def reference_connected_components(
    edges: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = Random(3)
    chain_nodes = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((node, node + 1) for node in range(1000, 1100)),
        *((2999, node) for node in range(2000, 2200)),
        *((rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(200)),
        (9000, 9000),
    ]
    src_nodes, dst_nodes = zip(*edges)
    components_df = connected_components(
        make_df(spark, node=src_nodes, other=dst_nodes)
    )
    assert values(components_df, "node", "component") == reference_connected_components(
        edges
    )


def test_edges_by_key_links_each_node_to_lowest_id_with_same_key(spark):
    df = make_df(spark, id=list(range(103)), key=["hot"] * 100 + ["alone", None, None])
    assert values(edges_by_key(df, "id", ["key"]), "node", "other") == [
        (node, 0) for node in range(1, 100)
    ]


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "broadcast_limit"), [(1, 2**20), (2, 2**20), (2, 0), (3, 0)]
)
def test_edit_distance_join_finds_all_pairs_within_max_edits(
    spark, monkeypatch, max_edits, broadcast_limit
):
    monkeypatch.setattr(
        "billdock.operators.joins.BROADCAST_LIMIT_BYTES", broadcast_limit
    )
    rng = Random(4)
    probes, targets = (
        [
            (
                rng.choice("xy"),
                "".join(rng.choices("abé🙂", k=rng.randint(0, max_length))),
            )
            for _ in range(60)
        ]
        for max_length in (5, 9)
    )
    matches_df = edit_distance_join(
        make_df(spark, **dict(zip(["group", "probe"], zip(*probes, ("x", None))))),
        make_df(spark, **dict(zip(["group", "target"], zip(*targets, (None, "a"))))),
        max_edits,
        ["group"],
    )
    scored_pairs = {
        (g, a, b, levenshtein(a, b))
        for (g, a), (h, b) in product(probes, targets)
        if g == h
    }
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        pair for pair in scored_pairs if pair[3] <= max_edits
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_is_exact_for_long_strings(spark, max_edits):
    rng = Random(6)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(text) - 1, *rng.choices(range(len(text)), k=3)])
            text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
        return text

    lengths = [*range(62, 68), 150]
    probes = ["".join(rng.choices("abcé🙂", k=length)) for length in lengths]
    pairs = {(probe, add_typos(probe)) for probe in probes for _ in range(25)}
    matches_df = edit_distance_join(
        make_df(spark, probe=probes),
        make_df(spark, target=[target for _, target in pairs]),
        max_edits,
    )
    scored_pairs = [(*pair, levenshtein(*pair)) for pair in pairs]
    assert sorted(matches_df.collect()) == sorted(
        pair for pair in scored_pairs if pair[2] <= max_edits
    )


@pytest.mark.parametrize("max_edits", [3, 4])
def test_edit_distance_join_uses_few_blocking_keys_for_large_distances(
    spark, monkeypatch, max_edits
):
    rng, key_counts = Random(9), []

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, max_edits + 1)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "_", "ß" + text[pos : pos + 1]])
                + text[pos + 1 :]
            )
        return text

    def record_key_count(keys, size):
        key_counts.append(keys.count())
        return keys

    monkeypatch.setattr("billdock.operators.edit_distance.sized_side", record_key_count)
    probes = ["".join(rng.choices("ab ?é🙂", k=length)) for length in range(25)]
    targets = sorted({add_typos(probe) for probe in probes for _ in range(15)})
    matches_df = edit_distance_join(
        make_df(spark, probe=probes), make_df(spark, target=targets), max_edits
    )
    scored_pairs = [(*pair, levenshtein(*pair)) for pair in product(probes, targets)]
    assert sorted(matches_df.collect()) == sorted(
        pair for pair in scored_pairs if pair[2] <= max_edits
    )
    assert key_counts == [(max_edits + 1) * len(probes)]


def test_long_common_prefix_does_not_inflate_candidate_pairs(spark):
    rng = Random(7)
    prefix = "REGIONAL ORTHOPAEDIC AND SPORTS MEDICINE ASSOCIATES OF THE VALLEY AT "
    names = [
        prefix + "".join(rng.choices("ABCDEFGHIJKLMNOP", k=10)) for _ in range(1000)
    ]
    misspelled_names = [name.replace("SPORTS", "SPORT") for name in names]
    candidates = set(
        candidate_pairs(
            make_df(spark, probe=names), make_df(spark, target=misspelled_names), 1
        ).collect()
    )
    assert set(zip(names, misspelled_names)) <= candidates and len(
        candidates
    ) < 1.1 * len(names)


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = Random(5)
    rows = [
        ("one", 7),
        ("ties", None),
        *(("ties", rng.randint(-2, 2)) for _ in range(100)),
    ]
    rows += [("narrow", 10**9 + rng.randint(0, 500)) for _ in range(70)]
    rows += [("wide", rng.randint(-(10**15), 10**15)) for _ in range(101)]
    quantiles = {
        "low": Fraction(0),
        "p7": Fraction(7, 100),
        "median": Fraction(1, 2),
        "top": Fraction(1),
    }
    groups = defaultdict(list)
    for group, value in rows:
        groups[group] += [] if value is None else [value]
    expected = [
        (
            group,
            len(samples),
            *(
                sorted(samples)[max(ceil(q * len(samples)), 1) - 1]
                for q in quantiles.values()
            ),
        )
        for group, samples in sorted(groups.items())
    ]
    result_df = exact_quantiles(
        make_df(spark, **dict(zip(["group", "value"], zip(*rows)))),
        ["group"],
        "value",
        quantiles,
    )
    assert values(result_df, *result_df.columns) == expected


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)

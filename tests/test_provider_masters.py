"""Test provider entity resolution on synthetic practices with known ground truth."""

from collections import defaultdict
from itertools import combinations, product
from random import Random
from string import ascii_lowercase

from pyspark.sql import functions as F

from billdock.matching.candidates import remaining_candidate_pairs
from billdock.matching.linkage import fit_weights
from billdock.matching.masters import MIN_LOG_ODDS, merge_providers
from billdock.matching.practices import INITIAL_WEIGHTS
from billdock.matching.queries import provider_master_merge
from billdock.sources.tables import read_tables
from tests.builders import make_df


def make_published_provider(
    provider_id: int,
    name: str | None,
    street: str | None,
    zip_code: str,
    tax_id: str,
    **overrides,
) -> dict:
    row = {
        "id": provider_id,
        "practice_name": name,
        "billing_address1": street,
        "billing_zip": zip_code,
    }
    return row | {"tax_id": f"{tax_id}-0000"} | overrides


def pairs_within_groups(groups) -> set[tuple]:
    return {pair for group in groups for pair in combinations(sorted(group), 2)}


def test_fit_weights_updates_observed_levels_and_preserves_unseen_levels(spark):
    labeled_df = make_df(
        spark, zip=["same"] * 500, verdict=[1] * 50 + [0] * 449 + [None]
    )
    weights = fit_weights(
        labeled_df, "verdict", {"zip": {"same": 2.0, "differs": -1.0}}
    )
    assert -2.2 < weights["zip"]["same"] < -2 and weights["zip"]["differs"] == -1


def test_merges_variants_but_not_similarly_named_practices(spark, tables_of):
    practices = [
        [
            (f"Acme Pharmacy {n}", f"{n} Test St", "00001", "000000001", f"A{n}"),
            (f"ACME PHARMCY {n}, INC.", f"{n} TEST STREET", "00001", "000000001", None),
            (f"Acme Pharmacy {n}", f"{n * 7} Moved Rd", "00002", "000000001", f"A{n}"),
        ]
        for n in range(100, 130)
    ]
    practices += [
        [
            (f"{first_name} Gonzalez", "5 Tower Ave", "00003", tax_id, first_name),
            (f"Gonzalez, {first_name}", "5 Tower Avenue", "00003", tax_id, first_name),
        ]
        for first_name, tax_id in [("Maria", "000000012"), ("Mario", "000000013")]
    ]
    # This practice changed its address and tax ID. Only the higher of its two reported licence numbers links the rows.
    practices.append(
        [
            ("Oak Clinic", "1 Old St", "4", "111", None),
            ("Oak Clinic", "9 Far Rd", "5", "222", "Z9"),
        ]
    )
    licences = [
        dict(provider_name=" Oak Clinic", tax_id="111", license_number=number)
        for number in ("B1", "Z9")
    ]
    providers = [
        make_published_provider(
            10 * practice_idx + variant_idx, *row, state_license_no=licence
        )
        for practice_idx, rows in enumerate(practices)
        for variant_idx, (*row, licence) in enumerate(rows)
    ]
    predicted_clusters = defaultdict(set)
    true_clusters = defaultdict(set)
    for row in provider_master_merge(
        spark, tables_of(providers=providers, provider_licences=licences)
    ).collect():
        predicted_clusters[row.master_key].add(row.source_id)
        true_clusters[row.source_id // 10].add(row.source_id)
    predicted_pairs = pairs_within_groups(predicted_clusters.values())
    true_pairs = pairs_within_groups(true_clusters.values())
    assert not predicted_pairs - true_pairs, "precision"
    assert not true_pairs - predicted_pairs, "recall"


def test_large_chain_records_merge_only_within_each_named_branch(spark, tables_of):
    rng = Random(5)
    rows = []
    # Each name segment is shared by many of the 2,048 branches.
    segments = [2 * first + 2 * second for first, second in product("abcd", "efghijkl")]
    for i, (prefix, suffix) in enumerate(product(segments, segments)):
        # Each branch name differs from another branch's by one letter. Each branch also has a later row
        # with the same tax ID, a different address and no licence.
        for name, licence in (f"Rx {prefix}y{suffix}", f"A{i}"), (
            f"Rx {prefix}z{suffix}",
            f"B{i}",
        ):
            name_variant = [name, name[:5] + name[6:], f"{name[3:]}, Rx"][i % 3]
            rows += [(name, licence), (name_variant, None)]
    streets = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in rows]
    providers = [
        make_published_provider(
            n, name, streets[n], str(n), "000000001", state_license_no=licence
        )
        for n, (name, licence) in enumerate(rows)
    ]

    predicted_clusters = defaultdict(set)
    for row in provider_master_merge(spark, tables_of(providers=providers)).collect():
        predicted_clusters[row.master_key].add(row.source_id)
    predicted_pairs = pairs_within_groups(predicted_clusters.values())
    true_pairs = {(n, n + 1) for n in range(0, len(providers), 2)}
    assert {
        "missed": len(true_pairs - predicted_pairs),
        "wrong": len(predicted_pairs - true_pairs),
    } == {"missed": 0, "wrong": 0}


def test_dissimilar_names_are_candidates_only_if_weights_allow_a_match(spark):
    names = [f"{letter * 6} CLINIC" for letter in "ABCD"]
    profiles_df = make_df(
        spark, profile=[1, 2, 3, 4], component=[1, 2, 3, 1], name_key=names
    )
    profiles_df = profiles_df.withColumns(
        {
            column: F.lit("1")
            for column in ("branch", "street_key", "zip_key", "tax_key")
        }
    )
    licences_df = make_df(spark, profile=[1, 2, 3, 4], licence=["L1", "L2", "L2", "L1"])
    assert remaining_candidate_pairs(
        profiles_df, licences_df, INITIAL_WEIGHTS, MIN_LOG_ODDS
    ).isEmpty()
    lenient_weights = INITIAL_WEIGHTS | {"name": {"differs": -9.0}}
    assert remaining_candidate_pairs(
        profiles_df, licences_df, lenient_weights, MIN_LOG_ODDS
    ).collect() == [(3, 2)]


def test_merge_precision_and_recall_on_holdout_reviews(spark, large_sample_dir):
    table_names = (
        "providers",
        "provider_stage",
        "provider_listings",
        "provider_licences",
        "provider_reviews",
    )
    *tables, reviews_df = read_tables(spark, large_sample_dir, *table_names)
    is_holdout = F.col("reviewed_on") >= "2024-01-01"
    members_df = merge_providers(
        *tables, reviews_df.filter(~is_holdout)
    ).members.filter("source_table = 'provider_listings'")
    master_keys = dict(members_df.select("source_id", "master_key").collect())
    holdout_reviews = reviews_df.filter(is_holdout).dropna().collect()
    predicted = {
        row.id
        for row in holdout_reviews
        if master_keys[row.listing_a] == master_keys[row.listing_b]
    }
    expected = {row.id for row in holdout_reviews if row.same_practice}
    precision = len(predicted & expected) / len(predicted)
    recall = len(predicted & expected) / len(expected)
    assert precision >= 0.93 and recall >= 0.93


def test_learned_weights_do_not_merge_named_branches_on_shared_tokens(
    spark, large_sample_dir
):
    (providers_df,) = read_tables(spark, large_sample_dir, "providers")
    chain_df = providers_df.filter(F.col("practice_name").contains("Hulwylsh Rx"))
    chain_df = chain_df.select(
        F.col("id").alias("source_id"), F.trim("practice_name").alias("own_name")
    )
    members_df = provider_master_merge(spark, large_sample_dir).filter(
        "source_table = 'providers'"
    )
    master_name_pairs = (
        members_df.join(chain_df, "source_id")
        .select("master_key", "own_name")
        .distinct()
        .collect()
    )
    assert len(master_name_pairs) == len(dict(master_name_pairs)) > 30


def test_merges_injected_variants_but_not_colocated_practices(spark, tables_of):
    rng = Random(3)
    providers, true_clusters = [], defaultdict(set)
    for practice_idx in range(150):
        name = "".join(rng.choices(ascii_lowercase, k=8)).title() + " Clinic"
        # Consecutive pairs of practices share an address and tax ID. A third of all practices belong to one chain.
        street = f"{practice_idx // 2} Test St"
        zip_code = f"{practice_idx // 2:05d}"
        tax_id = "000000000" if practice_idx < 50 else f"{practice_idx // 2:09d}"
        licence = {"state_license_no": f"L{practice_idx}"}
        variants = [
            (name.upper() + ".", street.upper(), zip_code, tax_id, {}),
            (name[:3] + name[4:], street, zip_code, tax_id, {}),
            (name, f"{practice_idx} Moved Rd", f"9{practice_idx:04d}", tax_id, {}),
            (name, street, zip_code, f"9{practice_idx:08d}", {}),
            (
                name[:3] + "x" + name[3:],
                f"{practice_idx} Moved Rd",
                f"9{practice_idx:04d}",
                tax_id,
                licence,
            ),
        ]
        for *row, overrides in [
            (name, street, zip_code, tax_id, licence),
            *rng.sample(variants, practice_idx % 3),
        ]:
            true_clusters[practice_idx].add(len(providers))
            providers.append(make_published_provider(len(providers), *row, **overrides))

    predicted_clusters = defaultdict(set)
    for row in provider_master_merge(spark, tables_of(providers=providers)).collect():
        predicted_clusters[row.master_key].add(row.source_id)
    assert sorted(map(sorted, predicted_clusters.values())) == sorted(
        map(sorted, true_clusters.values())
    )


def test_master_record_uses_latest_valid_values(spark, tables_of):
    data_dir = tables_of(
        providers=[
            make_published_provider(
                1, " Example Clinic", "1 Old St", "00001", "000000001"
            ),
            make_published_provider(
                2, " EXAMPLE CLINIC", "2 New St", "00001", "000000001"
            ),
            make_published_provider(3, " EXAMPLE CLINIC", None, "00001", "000000001"),
            *(
                make_published_provider(n, None, f"{n} Side St", str(n), str(n))
                for n in range(10, 40)
            ),
        ],
        provider_stage=[
            dict(
                id=1,
                provider_name=" Example Clinic ",
                address1="1 Old St",
                zip="00001",
                tax_id="000000001",
            )
        ],
        provider_licences=[
            {
                "provider_name": " example clinic",
                "tax_id": "000000001",
                "license_number": "L1",
            }
        ],
    )
    rows = provider_master_merge(spark, data_dir).collect()
    assert len(rows) == 34 and len({row.master_key for row in rows}) == 31
    (staged_row,) = (row for row in rows if row.source_table == "provider_stage")
    assert staged_row[2:10] == (
        "providers:1",
        "Example Clinic",
        "2 New St",
        None,
        None,
        "00001",
        "000000001",
        "L1",
    )
    assert (staged_row.n_published, staged_row.n_staged, staged_row.n_listed) == (
        3,
        1,
        0,
    )


def test_every_row_gets_exactly_one_master(spark, awkward_dir, empty_dir):
    rows = provider_master_merge(spark, awkward_dir).collect()
    assert len(rows) == len({row[:2] for row in rows}) == 140
    assert provider_master_merge(spark, empty_dir).isEmpty()

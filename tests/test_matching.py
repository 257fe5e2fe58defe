"""Compare orphan matching with brute-force results on synthetic IDs with small edit distances."""

from itertools import product
from random import Random

import pytest

from tests.support import app_row, assert_same_rows, billing_row, write_tables
from twinledger.operators import graph
from twinledger.plans import matching

pytestmark = pytest.mark.usefixtures("small_hot_keys")


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def match_greedily(pairs):
    matched_left = set()
    matched_right = set()
    matches = []
    for cost, left, right in sorted(pairs):
        if left not in matched_left and right not in matched_right:
            matched_left.add(left)
            matched_right.add(right)
            matches.append((cost, left, right))
    return matches


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write orphan records with short and very long IDs.

    Return the data directory and the expected (gap_us, user_id, customer_id) candidates.
    """
    rng = Random(0)
    ids = {
        "".join(chars)
        for length in range(5)
        for chars in product("a😀 ", repeat=length)
    }
    for length in (63, 64, 65, 200, 4200):
        base_id = "".join(rng.choices("xy", k=length))
        for pos in (0, 1, length // 2, length // 2 + 1, length - 1):
            ids |= {
                base_id,
                *(
                    base_id[:pos] + edit + base_id[pos + 1 :]
                    for edit in ("", "z", "zx")
                ),
            }
    hours = {user: rng.randrange(10, 16) for user in sorted(ids)}
    app_ids = set(rng.sample(sorted(ids), len(ids) // 2))
    data_dir = write_tables(
        tmp_path_factory.mktemp("crowd"),
        internal_subscriptions=[
            app_row(user, last_updated=f"2024-03-10 {hours[user] + 7}:00:00")
            for user in app_ids
        ],
        billing_subscriptions=[
            billing_row(
                user, current_period_start=f"2024-03-10 {hours[user] + 7}:00:00"
            )
            for user in ids - app_ids
        ],
    )
    pairs = [
        (abs(hours[user] - hours[customer]) * 3_600_000_000, user, customer)
        for user, customer in product(app_ids, ids - app_ids)
        if abs(hours[user] - hours[customer]) <= 2 and is_one_edit_apart(user, customer)
    ]
    assert any(len(user) > 4096 for _, user, _ in pairs)
    return data_dir, pairs


def test_candidates_match_brute_force(spark, crowd):
    data_dir, pairs = crowd
    candidates_df = matching.find_orphan_match_candidates(spark, data_dir)
    assert_same_rows(
        candidates_df.select("gap_us", "user_id", "customer_id").collect(), pairs
    )


def test_one_to_one_matching_equals_sequential_greedy(spark, crowd):
    data_dir, pairs = crowd
    matches_df = matching.match_orphans_one_to_one(spark, data_dir)
    actual = matches_df.select("gap_us", "user_id", "customer_id").collect()
    assert_same_rows(actual, match_greedily(pairs))


def test_clusters_include_transitive_matches(spark, crowd):
    data_dir, pairs = crowd
    clusters = []
    for _, user, customer in pairs:
        edge = {("internal", user), ("billing", customer)}
        connected = [cluster for cluster in clusters if cluster & edge]
        clusters = [cluster for cluster in clusters if not cluster & edge] + [
            edge.union(*connected)
        ]
    expected = []
    for cluster in clusters:
        users = [member for source, member in cluster if source == "internal"]
        expected += [
            (*node, min(users), len(users), len(cluster) - len(users))
            for node in cluster
        ]
    assert_same_rows(
        matching.cluster_orphans_for_review(spark, data_dir).collect(), expected
    )


def test_empty_input_produces_no_matches(spark, empty_dir):
    assert matching.match_orphans_one_to_one(spark, empty_dir).isEmpty()


def test_only_unambiguous_mangled_ids_are_linked(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        internal_subscriptions=map(app_row, ["AB1", "AB2", "ab2", "AB3", " ", None]),
        billing_subscriptions=map(
            billing_row, ["cus_ab1", "AB1\xa0", "Ab2", "AB3", "ab3", "cus_"]
        ),
    )
    assert_same_rows(
        matching.repair_mangled_ids(spark, data_dir).collect(),
        [("cus_ab1", "AB1", "AB1"), ("AB1\xa0", "AB1", "AB1")],
    )


def test_greedy_matching_handles_chain_exceeding_task_limit(spark):
    chain = [(cost, f"L{cost // 2}", f"R{(cost + 1) // 2}") for cost in range(120)]
    star = [(cost % 5, "hub", f"R{cost}") for cost in range(60)]
    pairs_df = spark.createDataFrame(
        chain + star, "cost bigint, left string, right string"
    )
    matches_df = graph.greedy_matching(pairs_df, pass_pairs=50)
    assert_same_rows(matches_df.collect(), match_greedily(chain + star))


def test_disjoint_chains_do_not_increase_pass_count(spark, monkeypatch):
    pass_counts = []
    original_without_ids = graph._without_ids

    def without_ids_spy(*dfs):
        pass_counts[-1] += 1
        return original_without_ids(*dfs)

    monkeypatch.setattr(graph, "_without_ids", without_ids_spy)
    for num_chains in (1, 12):
        rows = [
            (cost, f"L{chain}.{cost // 2}", f"R{chain}.{(cost + 1) // 2}")
            for chain, cost in product(range(num_chains), range(12))
        ]
        pass_counts.append(0)
        pairs_df = spark.createDataFrame(rows, "cost bigint, left string, right string")
        matches_df = graph.greedy_matching(pairs_df, pass_pairs=12)
        assert_same_rows(matches_df.collect(), match_greedily(rows))
    assert pass_counts == [2, 2]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(f"chain {i}", f"chain {i + 1}") for i in range(200)]
    star = [("star hub", f"star {i}") for i in range(100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, ("pair a", "pair b")], "a string, b string"
    )
    rows = graph.connected_components(edges_df).collect()
    assert len(rows) == 201 + 101 + 2
    assert len({row.component for row in rows}) == 3
    assert all(row.node.split()[0] == row.component.split()[0] for row in rows)

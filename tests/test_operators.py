"""Test the generic operators against brute-force references, including on skewed data."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.functions.rows import row_hash
from docketry.operators import (
    graphs,
    joins,
    quantiles,
    running,
    sampling,
    spelling,
    timelines,
)
from docketry.operators.clustering import k_means
from docketry.operators.dedup import keep_first
from docketry.operators.typos import build_typo_edges
from docketry.runtime import create_small_df
from tests.support import (
    collect_row_counts,
    find_connected_components,
    get_physical_plan,
    collect_rows,
)


def largest_partition_share(df) -> float:
    sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def hot_facts(spark, without_broadcasts):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark.range(0, 90_000, 1, 64).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_fits_broadcast_respects_size_threshold(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**6))
    assert not joins.fits_broadcast(spark.range(40).select(F.repeat(F.lit("x"), 2**20)))


def test_fits_broadcast_uses_small_threshold_without_auto_broadcast(
    spark, without_broadcasts
):
    spark.conf.unset(joins.BROADCAST_BYTES_CONFIG_KEY)
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(20_000))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, hot_facts, how):
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS found")
    salted_df = joins.lookup_join(hot_facts, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert collect_row_counts(salted_df) == collect_row_counts(
        hot_facts.join(lookup_df, "key", how)
    )


def test_salted_lookup_join_reduces_partition_skew(spark, hot_facts):
    lookup_df = spark.range(5000).toDF("key")
    assert largest_partition_share(hot_facts.join(lookup_df, "key")) > 1 / 3
    assert (
        largest_partition_share(joins.lookup_join(hot_facts, lookup_df, ["key"])) < 0.2
    )


def test_group_totals_match_window_aggregates_without_skew(hot_facts):
    df = hot_facts.withColumn("key", F.nullif("key", F.lit(0)))
    totals_df = joins.with_group_totals(
        df, ["key"], ["id"], n=(F.sum, F.lit(1)), low=(F.min, "id")
    )
    window_exprs = "count(*) OVER (PARTITION BY key)", "min(id) OVER (PARTITION BY key)"
    assert collect_row_counts(totals_df) == collect_row_counts(
        df.selectExpr("*", *window_exprs)
    )
    assert largest_partition_share(totals_df) < 0.2


def test_keep_first_deduplicates_before_shuffle(hot_facts):
    deduped_df = keep_first(hot_facts, ["key"], [F.desc("id")])
    assert (
        "row_number(), 1, Partial"
        in get_physical_plan(deduped_df).partition("Exchange")[2]
    )
    assert collect_row_counts(deduped_df.select("key", "id")) == collect_row_counts(
        hot_facts.groupBy("key").max("id")
    )


def test_preceding_sums_and_previous_row_match_window_functions_with_less_skew(
    hot_facts,
):
    df = hot_facts.withColumn("key", F.nullif("key", F.lit(0)))
    over_clause = "OVER (PARTITION BY key ORDER BY id)"
    totals_df = running.with_preceding_sums(df, ["key"], ["id"], before="id")
    assert collect_row_counts(totals_df) == collect_row_counts(
        df.selectExpr("*", f"sum(id) {over_clause} - id")
    )
    assert largest_partition_share(totals_df.where("key IS NULL")) < 0.8
    lag_df = running.with_previous_row(df, ["key"], ["id"], []).selectExpr(
        "id", "previous.id lag"
    )
    assert collect_row_counts(lag_df) == collect_row_counts(
        df.selectExpr("id", f"lag(id) {over_clause}")
    )


def _generate_edge_case_columns():
    rng = random.Random(1)
    large_int = 2**62
    return {
        "one value": [7],
        "two values": [-(2**63), 2**63 - 1],
        "spread": [rng.randrange(-(10**14), 10**14) for _ in range(30_001)],
        "a third tied": [
            rng.choice([5, rng.randrange(10**6), -rng.randrange(9)])
            for _ in range(30_000)
        ],
        "beyond doubles": [
            rng.choice([-large_int, large_int]) + rng.randrange(3000)
            for _ in range(20_000)
        ],
    }


@pytest.mark.parametrize("name", _generate_edge_case_columns())
@pytest.mark.parametrize("counted_values", [5000, 20], ids=["two scans", "more scans"])
def test_exact_quantiles_match_sorted_list(spark, name, counted_values):
    values = _generate_edge_case_columns()[name]
    df = create_small_df(spark, zip(values), "v bigint")
    probabilities = [Fraction(decile, 10) for decile in range(11)]
    ordered, expected = sorted(values), []
    for probability in probabilities:
        index, fraction = divmod(probability * (len(values) - 1), 1)
        expected.append(
            ordered[index]
            + (ordered[index + bool(fraction)] - ordered[index]) * fraction
        )
    assert (
        quantiles.IntegerOrderStatistics(df, F.col("v"), counted_values).quantiles(
            probabilities
        )
        == expected
    )


@pytest.mark.parametrize("name", _generate_edge_case_columns())
def test_approximate_quantiles_are_input_values_within_rank_tolerance(spark, name):
    values = np.sort(_generate_edge_case_columns()[name])
    probabilities = [Fraction(percentile, 100) for percentile in range(1, 100)]
    order_stats = quantiles.IntegerOrderStatistics(
        create_small_df(spark, zip(values), "v bigint"), F.col("v")
    )
    for probability, estimate in zip(
        probabilities, order_stats.approximate_quantiles(probabilities), strict=True
    ):
        assert estimate in values
        assert (values < estimate).mean() <= probability + 0.001
        assert (values <= estimate).mean() >= probability - 0.001


def test_histogram_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(2)
    groups = {size: [rng.randrange(12) for _ in range(size)] for size in range(1, 40)}
    bins = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter(values).items()
    ]
    histogram_df = create_small_df(spark, bins, "key int, value int, n bigint")
    probabilities = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    for key, *actual in collect_rows(
        quantiles.histogram_quantiles(
            histogram_df, ["key"], "value", "n", probabilities
        )
    ):
        assert actual == pytest.approx(np.quantile(groups[key], [0.5, 0.9]))


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(750_050).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    sample_counts = collect_row_counts(sampling.sample_rows(df, Fraction(1, 100), 42))
    assert sample_counts.total() == 7500
    assert sample_counts.pop((None,)) == pytest.approx(2500, abs=200)
    assert set(sample_counts.values()) == {1}


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(3000).selectExpr("id % 700 AS value")

    def collect_sample(input_df, seed):
        return collect_row_counts(sampling.sample_rows(input_df, Fraction(1, 10), seed))

    shuffled_df = df.repartition(5).sortWithinPartitions("value")
    assert (
        collect_sample(df, 1) == collect_sample(shuffled_df, 1) != collect_sample(df, 2)
    )


@pytest.mark.parametrize(("n_rows", "size"), [(0, 0), (1, 1), (199, 1), (200, 2)])
def test_sample_size_edge_cases(spark, n_rows, size):
    assert (
        sampling.sample_rows(spark.range(n_rows), Fraction(1, 100), 42).count() == size
    )


def test_sample_predicates_are_exact_and_independent(spark):
    df = spark.range(400_000)
    predicates = sampling.sample_predicates(
        df, ["id"], {"a": Fraction(1, 2), "b": Fraction(1, 10)}, 42
    )
    n_a, n_b, n_both = df.agg(
        *map(F.count_if, [*predicates.values(), predicates["a"] & predicates["b"]])
    ).first()
    assert (n_a, n_b, n_both) == (200_000, 40_000, pytest.approx(20_000, abs=500))


def test_stratified_sample_has_exact_size_per_stratum(spark):
    df = spark.range(5, 300_000).selectExpr(
        "id", "length(CAST(id AS STRING)) AS digits"
    )
    sample_df = sampling.stratified_sample(df, ["id"], ["digits"], Fraction(1, 10), 42)
    sizes = dict(collect_rows(sample_df.groupBy("n_rows").count()))
    assert sizes == {5: 1, 90: 9, 900: 90, 9000: 900, 90_000: 9000, 200_000: 20_000}


def _date_from_offset(offset_days: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset_days)


def test_spans_merge_when_nested_or_within_max_gap(spark):
    spans = [
        ("a", _date_from_offset(start), _date_from_offset(end), 1)
        for start, end in [(0, 50), (5, 5), (60, 60), (71, 71)]
    ]
    df = create_small_df(
        spark, spans, "key string, first_date date, last_date date, n bigint"
    )
    merged = sorted(collect_rows(timelines.merge_spans(df, ["key"], 10, ["n"])))
    assert merged == [
        ("a", _date_from_offset(0), _date_from_offset(60), 3),
        ("a", _date_from_offset(71), _date_from_offset(71), 1),
    ]


def test_next_event_is_on_strictly_later_day(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", str(rng.randrange(40))]),
            _date_from_offset(rng.randrange(9)),
            str(i),
            rng.random() < 0.4,
        )
        for i in range(600)
    ]
    df = create_small_df(
        spark, rows, "key string, day date, id string, is_event boolean"
    )
    result_df = timelines.with_next_event(df, "key", "day", "id", "is_event")
    expected = [
        (
            _id,
            *min(
                ((d, i) for k, d, i, e in rows if e and k == key and d > day),
                default=(None, None),
            ),
        )
        for key, day, _id, is_event in rows
        if not is_event
    ]
    assert collect_row_counts(result_df.select("id", "next_day", "next_id")) == Counter(
        expected
    )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(400), 400)
    pairs = [*itertools.pairwise(chain), *((1000, 1000 + i) for i in range(300))]
    pairs += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [(str(left), str(right)) for left, right in pairs * 2]
    nodes_by_component = defaultdict(set)
    edges_df = create_small_df(spark, edges, "node string, other string")
    for node, component in collect_rows(graphs.connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert all(
        component_id in members for component_id, members in nodes_by_component.items()
    )


def test_connected_components_contracts_large_graph_with_hub(spark):
    edges_df = spark.range(1, 120_000).selectExpr(
        "id node", "if(id < 40000, 0, id - id % 4) other"
    )
    components_df = graphs.connected_components(edges_df)
    sizes = collect_row_counts(
        components_df.groupBy("component").count().select("count")
    )
    assert sizes == {(40_000,): 1, (4,): 20_000}


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(spark):
    edges = [(str(i), str(i + 1)) for i in range(70)] + [
        ("a", "b"),
        ("b", "c"),
        ("c", "b"),
    ]
    actual = collect_rows(
        graphs.resolve_chains(create_small_df(spark, edges, "node string, next string"))
    )
    expected = [(str(i), "70", 70 - i) for i in range(70)] + [
        (node, None, None) for node in "abc"
    ]
    assert Counter(actual) == Counter(expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.fixture(scope="module")
def mistyped():
    rng = random.Random(6)
    alphabet = "abcª😀"
    texts = set()
    for length in [1, 2, 4, 9, 9, 20, 30, 31, 32, 33, 34, 35, 60] * 2:
        base = rng.choices(alphabet, k=length)
        for _ in range(5):
            chars = list(base)
            for _ in range(rng.randrange(4)):
                pos = rng.choice([0, len(chars), rng.randrange(len(chars) + 1)])
                chars[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.add("".join(chars))
    pairs = (
        pair
        for pair in itertools.product(texts, texts)
        if abs(len(pair[0]) - len(pair[1])) < 4
    )
    return texts, {pair: edit_distance(*pair) for pair in pairs}


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_match_finds_all_pairs_within_max_edits(spark, mistyped, max_edits):
    texts, distances = mistyped
    df = create_small_df(spark, zip(texts), "text string")
    matches_df = spelling.fuzzy_match(df, df.toDF("candidate"), max_edits)
    assert collect_row_counts(matches_df) == Counter(
        (*pair, d) for pair, d in distances.items() if d <= max_edits
    )


def test_typo_edges_match_brute_force_components_within_two_edits(spark, mistyped):
    texts, distances = mistyped
    edges = set(
        collect_rows(
            build_typo_edges(create_small_df(spark, zip(texts), "text string"))
        )
    )
    assert all(distances[edge] <= 2 for edge in edges)
    assert find_connected_components(edges) == find_connected_components(
        pair for pair, d in distances.items() if d <= 2
    )


def test_typo_edges_detect_edits_in_repeated_substrings(spark):
    """Each group of three variants has its own alphabet, so no path through another group can mask a missing edge."""
    rng = random.Random(9)
    texts = set()
    near_pairs = []
    for group_id in range(500):
        alphabet = chr(0x4E00 + 2 * group_id), chr(0x4E01 + 2 * group_id)
        base, variants = rng.choices(alphabet, k=rng.choice([1, 2, 7])) * 7, set()
        for _ in range(3):
            chars = base[:7]
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(chars) + 1)
                chars[pos : pos + rng.randrange(3)] = rng.choices(
                    alphabet, k=rng.randrange(3)
                )
            variants.add("".join(chars))
        texts |= variants
        near_pairs += [
            pair
            for pair in itertools.permutations(variants, 2)
            if edit_distance(*pair) <= 2
        ]
    edges = set(
        collect_rows(
            build_typo_edges(create_small_df(spark, zip(texts), "text string"))
        )
    )
    assert edges <= set(near_pairs) and find_connected_components(
        edges
    ) == find_connected_components(near_pairs)


def test_typo_edge_count_scales_linearly_with_cluster_size(spark):
    rng, cluster_by_text = random.Random(10), {}
    for length, n_typos in itertools.product([20, 400], [500, 1000, 2000]):
        base = "".join(rng.choices("ABCDEFGH ", k=length))
        for typo_id in rng.sample(range(length * 200), n_typos):
            pos, char_offset = divmod(typo_id, 200)
            cluster_by_text[base[:pos] + chr(0x100 + char_offset) + base[pos + 1 :]] = (
                length,
                n_typos,
            )
    edges = collect_rows(
        build_typo_edges(create_small_df(spark, zip(cluster_by_text), "text string"))
    )
    edges_per_cluster = Counter(cluster_by_text[node] for node, _ in edges)
    edges_per_node = {
        cluster: n / cluster[1] for cluster, n in edges_per_cluster.items()
    }
    # Linking all pairs would give each text hundreds of edges, and four times as many in the largest cluster.
    assert all(
        n_edges <= min(10, 2 * edges_per_node[length, 500])
        for (length, _), n_edges in edges_per_node.items()
    )
    assert sorted(map(len, find_connected_components(edges))) == [
        500,
        500,
        1000,
        1000,
        2000,
        2000,
    ]


def test_k_means_converges_on_uniform_points(spark):
    points = np.random.default_rng(1).uniform(size=(5000, 2)) * [1, 0.8]
    clustered_df = k_means(
        create_small_df(spark, points.tolist(), "x double, y double"), ["x", "y"], 4, 42
    )
    pdf = clustered_df.toPandas()
    centroids = pdf.groupby("cluster_no")[["x", "y"]].mean().to_numpy()
    distances = np.linalg.norm(pdf[["x", "y"]].to_numpy()[:, None] - centroids, axis=2)
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[range(5000), pdf.cluster_no]
    )
    assert (distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.99
    assert (pdf.distance**2).mean() <= 1.03 * (0.5**2 + 0.4**2) / 12


def test_k_means_separates_duplicated_point_and_three_blobs_regardless_of_partitioning(
    spark,
):
    noise = np.random.default_rng(0).normal(0, 0.05, (3000, 2))
    points = [
        *(noise + np.tile([[0, 1], [1, 0], [1, 1]], (1000, 1))).tolist(),
        *[[0.0, 0.0]] * 1500,
    ]
    df = create_small_df(spark, points, "x double, y double")
    original_counts, repartitioned_counts = (
        collect_row_counts(
            k_means(input_df, ["x", "y"], 4, 42).selectExpr(
                "int(x + 0.5)", "int(y + 0.5)", "cluster_no"
            )
        )
        for input_df in (df, df.repartition(3))
    )
    assert original_counts == repartitioned_counts
    assert sorted(original_counts.values()) == [1000, 1000, 1000, 1500]


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 4])
def test_k_means_assigns_one_cluster_per_distinct_point_up_to_k(spark, n_distinct):
    df = create_small_df(spark, [[i / 3] for i in range(n_distinct)] * 5, "x double")
    assignments = k_means(df, ["x"], 4, 42).collect()
    assert {row.cluster_no for row in assignments} == set(range(n_distinct))
    assert all(row.distance < 1e-12 for row in assignments)


def test_sample_shuffles_only_candidate_rows_and_selects_lowest_hashes(
    spark, monkeypatch
):
    values = [f"row-{n}" for n in range(20_000)] + ["row-7"] * 300 + [None] * 300
    numbered_rows = [
        (value, n + 1)
        for value, n_copies in Counter(values).items()
        for n in range(n_copies)
    ]
    numbered_df = create_small_df(spark, numbered_rows, "value string, copy bigint")
    expected_df = (
        numbered_df.orderBy(row_hash(numbered_df.columns, "42"))
        .limit(206)
        .select("value")
    )
    original_number_copies = sampling._number_copies
    shuffled_counts = []

    def spy_number_copies(df):
        shuffled_counts.append(df.count())
        return original_number_copies(df)

    monkeypatch.setattr(sampling, "_number_copies", spy_number_copies)
    sample_df = sampling.sample_rows(numbered_df.select("value"), Fraction(1, 100), 42)
    assert collect_row_counts(sample_df) == collect_row_counts(expected_df)
    assert sum(shuffled_counts) < 1100

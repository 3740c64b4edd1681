"""Link strings within edit distance 2, in time nearly linear in their length.

For two such strings, the first edit follows their common prefix and the last edit precedes their
common suffix. At each branch point of the implicit trie, the heavy path is the branch that most
strings follow. Of any two strings that diverge, at least one leaves the heavy path, and a string
can do so only a logarithmic number of times. Each string therefore generates variants only at
those few positions, and strings that share a variant are linked (based on Cole, Gottlieb and
Lewenstein, "Dictionary matching and indexing with errors and don't cares", 2004).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.rows import row_hash
from docketry.operators.joins import lookup_join, with_group_totals
from docketry.runtime import materialize, task_count

_SEGMENT_LENGTH = 32

# Costs are in half edits: a wildcard is one substitution, with its cost split between both strings.
_MAX_EDIT_COST = 4

# Edits to try at a branch point: (characters deleted, SQL for inserted text, is wildcard, cost).
_EDIT_OPERATIONS = (
    (1, "left(main_way, 1)", False, 2),
    (0, "left(main_way, 1)", False, 2),
    (1, "''", False, 2),
    (1, "'?'", True, 1),
    (2, "''", False, 4),
    (0, "main_way", False, 4),
)


def build_typo_edges(texts: DataFrame) -> DataFrame:
    """Return edges (``node``, ``other``) that connect all strings within edit distance 2.

    Each edge is such a pair. Strings that share a variant are linked to the one with the lowest
    edit cost rather than pairwise: a string within the cost limit of any of them is also within
    the limit of that one.
    """
    repartitioned = (
        texts.select("text")
        .dropna()
        .repartition(task_count(texts.sparkSession), "text")
    )
    texts_with_id = materialize(
        repartitioned.withColumn("id", F.monotonically_increasing_id()), "texts"
    )
    variants = _generate_variants(
        texts_with_id.join(
            _candidate_edits(_find_branch_points(texts_with_id)), "id", "left"
        )
    )
    min_cost_agg = F.min, F.struct("cost", "id")
    id_edges = (
        with_group_totals(variants, ["variant"], ["id"], cheapest=min_cost_agg)
        .filter(f"id != cheapest.id AND cost + cheapest.cost <= {_MAX_EDIT_COST}")
        .selectExpr("id", "cheapest.id AS other_id")
        .distinct()
    )
    text_edges = materialize(id_edges, "typo-links").join(
        texts_with_id.toDF("node", "id"), "id"
    )
    text_edges = lookup_join(
        text_edges, texts_with_id.toDF("other", "other_id"), ["other_id"], "inner"
    )
    return text_edges.select("node", "other")


def _find_branch_points(texts_with_id: DataFrame) -> DataFrame:
    """Find where each string leaves the heavy path, scanning from either end.

    Each row includes the next two characters of the heavy path.
    """
    directed_texts = texts_with_id.selectExpr(
        "id", "stack(2, false, text, true, reverse(text)) (is_back, text)"
    )
    # Hash each prefix in two parts to avoid rescanning the whole string at every position.
    segments = directed_texts.selectExpr(
        "*", f"explode(sequence(0, length(text), {_SEGMENT_LENGTH})) AS start"
    )
    positions = (
        segments.selectExpr(
            "* EXCEPT (text)",
            "xxhash64(is_back, left(text, start)) AS behind",
            f"substring(text, start + 1, {_SEGMENT_LENGTH + 1}) AS stretch",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(length(stretch), {_SEGMENT_LENGTH - 1}))) AS step",
        )
        .selectExpr(
            "id",
            "is_back",
            "start + step AS place",
            "xxhash64(behind, left(stretch, step)) AS fork",
            "substring(stretch, step + 1, 2) AS way",
        )
    )

    def select_heaviest_branch(df: DataFrame, *keys: str) -> DataFrame:
        heaviest = F.max(F.struct("n", "way"))["way"].alias("way")
        totals = F.sum("n").alias("n"), F.count("*").alias("n_ways")
        return df.groupBy(*map(F.expr, keys)).agg(heaviest, *totals)

    branch_counts = (
        positions.groupBy("fork", "way")
        .agg(F.count("*").alias("n"))
        .repartition("fork")
    )
    branch_points = select_heaviest_branch(
        select_heaviest_branch(branch_counts, "fork", "left(way, 1)"), "fork"
    ).filter("n_ways > 1")
    branch_points = materialize(
        branch_points.selectExpr("fork", "way AS main_way"), "forks"
    )
    return lookup_join(positions, branch_points, ["fork"], "inner").filter(
        "left(way, 1) != left(main_way, 1)"
    )


def _edit_struct_sql(
    position_sql: str, n_deleted: int, insert_sql: str, is_wildcard: bool, cost: int
) -> str:
    wildcard_position = position_sql if is_wildcard else -1
    return f"struct({position_sql} place, {n_deleted} dropped, {insert_sql} put, {wildcard_position} wild_at, {cost} cost)"


def _candidate_edits(branch_points: DataFrame) -> DataFrame:
    """Collect each string's candidate edits into one array per scan direction."""
    edits_sql = f"array({', '.join(_edit_struct_sql('place', *operation) for operation in _EDIT_OPERATIONS)})"
    return branch_points.groupBy("id").agg(
        F.expr(
            f"flatten(collect_list({edits_sql}) FILTER (WHERE NOT is_back)) AS fronts"
        ),
        F.expr(f"flatten(collect_list({edits_sql}) FILTER (WHERE is_back)) AS backs"),
    )


def _generate_variants(texts: DataFrame) -> DataFrame:
    """Apply at most one edit from each end and return ``id``, ``cost`` and the variant's hash."""
    no_edit = f"array({_edit_struct_sql('0', 0, repr(''), False, 0)})"
    texts = texts.repartition(task_count(texts.sparkSession)).withColumn(
        "size", F.length("text")
    )
    for side in "front", "back":
        candidates = f"coalesce(concat({side}s, {no_edit}), {no_edit})"
        texts = texts.selectExpr(
            f"* EXCEPT ({side}s)", f"explode({candidates}) AS {side}"
        )
    middle_length = "size - front.place - front.dropped - back.place - back.dropped"
    edited = texts.filter(
        f"{middle_length} >= 0 AND front.cost + back.cost <= {_MAX_EDIT_COST}"
    ).selectExpr(
        "id",
        "front.cost + back.cost AS cost",
        "array(front.wild_at, back.wild_at) AS wildcards",
        f"""concat(
            left(text, front.place), front.put,
            substring(text, front.place + front.dropped + 1, {middle_length}),
            reverse(back.put), right(text, back.place)
        ) AS edited""",
    )
    return edited.select(
        "id", "cost", row_hash(["edited", "wildcards"]).alias("variant")
    )

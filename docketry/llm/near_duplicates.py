"""Group near-duplicate documents using MinHash LSH with tensored banding.

Comparing all pairs in a bucket is quadratic in the size of a duplicate group. Three steps avoid
that cost while still covering every candidate pair that could merge two groups:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each set is compared with a few anchor documents that share its half keys. This finds most
   group merges.
3. Bucket keys are built only from half keys that still span multiple groups, and only members of
   different groups are paired. Oversized buckets caused by a shared passage are pruned first.

Set sizes and parity sketches filter out most candidates with no false negatives. The remaining
pairs are verified by exact Jaccard similarity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import map_batches
from docketry.llm.minhash import PARITY_WORDS, SIGNATURE_SCHEMA, Banding
from docketry.operators.dedup import top_n_per_key
from docketry.operators.graphs import connected_components, remap_values
from docketry.operators.joins import fits_broadcast, lookup_join
from docketry.runtime import materialize, task_count

# More anchors would mostly match the same group again. The LSH bucket pass finds any missed pairs.
_MAX_ANCHOR_ATTEMPTS = 3


def find_near_duplicate_groups(
    docs: DataFrame, banding: Banding, tile_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Each connected component of matching documents is identified by its smallest id, and that
    document is the one kept. Text that is null or has no words has an empty shingle set and never
    matches. Rows with a null id are dropped, and duplicate rows count once. If an id has multiple
    texts, any one may represent it. Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    signatures = materialize(
        map_batches(texts, banding.sign, SIGNATURE_SCHEMA), "signatures"
    )
    equal_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
    )
    labelled = lookup_join(
        signatures, materialize(equal_sets.drop("last"), "equal-sets"), ["digest"]
    )
    labelled = labelled.withColumn("component_id", F.coalesce("first", "doc_id"))
    sets = labelled.filter("doc_id = component_id AND n_shingles > 0")

    entries = _find_shared_half_keys(sets)
    groups = _assign_components(
        _confirmed(_anchor_pairs(entries, sets, banding), texts, banding)
    )
    members = _prune_bucket_members(
        _build_bucket_keys(entries, groups, sets), texts, banding, tile_size
    )
    cross_group_edges = _confirmed(_pairs_across(members, banding), texts, banding)
    merged_groups = _assign_components(
        remap_values(cross_group_edges, ["node", "other"], groups)
    )

    assignments = labelled.select("doc_id", "n_shingles", "component_id")
    for mapping in groups, merged_groups:
        assignments = remap_values(assignments, ["component_id"], mapping)
    return (
        assignments.groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min("component_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def remove_near_duplicates(docs: DataFrame, banding: Banding) -> DataFrame:
    """Deduplicate ``docs``, keeping rows with their group's smallest id or a null id."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, banding).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    return lookup_join(
        rows, materialize(duplicate_ids, "copies"), ["doc_id"], "left_anti"
    ).select("row.*")


def _find_shared_half_keys(sets: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``half`` and ``anchors`` for half keys shared by multiple sets.

    The anchors are the set with the lowest id and the set with the fewest shingles. When documents
    share a passage, the smallest has the least other content, so it is similar to most of the rest.
    """
    entries = sets.select("doc_id", "n_shingles", F.explode("halves").alias("half"))
    first_id = F.min("doc_id")
    smallest_set_id = F.min_by("doc_id", "n_shingles")
    half_keys = entries.groupBy("half").agg(
        F.array_distinct(F.array(first_id, smallest_set_id)).alias("anchors"),
        (first_id < F.max("doc_id")).alias("is_shared"),
    )
    shared_keys = materialize(half_keys.filter("is_shared").drop("is_shared"), "halves")
    shared_entries = lookup_join(
        entries.drop("n_shingles"), shared_keys, ["half"], "inner"
    )
    return materialize(shared_entries, "entries")


def _anchor_pairs(entries: DataFrame, sets: DataFrame, banding: Banding) -> DataFrame:
    """Pair each set with its top anchors by shared half keys, requiring two (a full bucket key)."""
    collisions = entries.select(
        F.col("doc_id").alias("node"), F.explode("anchors").alias("other")
    )
    pairs = (
        collisions.filter("node != other")
        .groupBy("node", "other")
        .count()
        .filter("count > 1")
    )
    summaries = _build_set_summaries(sets)
    with_node = pairs.join(summaries.toDF("node", "a"), "node")
    with_both = lookup_join(
        with_node, summaries.toDF("other", "b"), ["other"], "inner", False
    )
    candidates = with_both.filter(_is_candidate_pair(banding)).select(
        "node", "other", "count"
    )
    top_pairs = top_n_per_key(
        candidates, ["node"], [F.desc("count"), "other"], _MAX_ANCHOR_ATTEMPTS, "place"
    )
    return top_pairs.select("node", "other")


def _build_bucket_keys(
    entries: DataFrame, groups: DataFrame, sets: DataFrame
) -> DataFrame:
    """Build a bucket ``key`` for each pair of a set's ``halves`` that span multiple groups.

    ``is_outsider`` is true if the set is not in the largest group sharing the key's first half.
    """
    singletons = entries.selectExpr("doc_id", "half", "doc_id AS group_id")
    with_groups = remap_values(singletons, ["group_id"], groups)
    group_counts = with_groups.groupBy("half", "group_id").count()
    multi_group_keys = group_counts.groupBy("half").agg(
        F.max_by("group_id", "count").alias("largest"), F.count("*").alias("n_groups")
    )
    multi_group_keys = materialize(
        multi_group_keys.filter("n_groups > 1").drop("n_groups"), "mixed-halves"
    )
    flagged_half = F.struct(
        "half", (F.col("group_id") != F.col("largest")).alias("is_outsider")
    )
    candidates = materialize(
        lookup_join(with_groups, multi_group_keys, ["half"], "inner")
        .groupBy("doc_id", "group_id")
        .agg(F.sort_array(F.collect_set(flagged_half)).alias("open"))
        .filter("size(open) > 1")
        .join(_build_set_summaries(sets), "doc_id")
        .dropDuplicates(["doc_id"]),
        "suspects",
    )
    return (
        candidates.selectExpr(
            "*", "open.half AS halves", "posexplode(open) AS (place, first)"
        )
        .selectExpr("*", "explode(slice(halves, place + 2, size(halves))) AS second")
        .selectExpr("*", "first.is_outsider", "xxhash64(first.half, second) AS key")
        .drop("open", "place", "first", "second")
    )


def _find_multi_group_buckets(keyed: DataFrame, tile_size: int) -> DataFrame:
    """Return the buckets that span multiple groups, with their minimum set size and tile counts."""
    buckets = keyed.groupBy("key").agg(
        F.ceil(F.count_if("is_outsider") / tile_size).alias("n_rows"),
        F.ceil(F.count("*") / tile_size).alias("n_columns"),
        F.min("summary.n_shingles").alias("smallest"),
        (F.min("group_id") < F.max("group_id")).alias("is_mixed"),
    )
    return materialize(buckets.filter("is_mixed").drop("is_mixed"), "buckets")


def _prune_bucket_members(
    keyed: DataFrame, texts: DataFrame, banding: Banding, tile_size: int
) -> DataFrame:
    """Return multi-group bucket members, pruning those in oversized buckets that cannot match.

    Documents that share only a passage collide in that passage's buckets. The number of shingles a
    document shares with any other group there is an upper bound on all its intersection sizes.
    """
    buckets = _find_multi_group_buckets(keyed, tile_size)
    members = lookup_join(keyed, buckets, ["key"], "inner")
    if buckets.filter("n_rows > 1").isEmpty():
        return members
    oversized = members.filter("n_rows > 1")
    percent = banding.percent
    overlaps = _count_shared_shingles(
        oversized.select("doc_id", "group_id").distinct(), texts, banding
    )
    candidates = materialize(
        lookup_join(oversized, overlaps, ["doc_id"], "inner")
        .filter(f"100 * n_common >= {percent} * summary.n_shingles")
        .filter(
            f"{100 + percent} * n_common >= {percent} * (summary.n_shingles + smallest)"
        )
        .select(*keyed.columns),
        "hopeful",
    )
    pruned = lookup_join(
        candidates, _find_multi_group_buckets(candidates, tile_size), ["key"], "inner"
    )
    return members.filter("n_rows = 1").unionByName(pruned)


def _count_shared_shingles(
    doc_groups: DataFrame, texts: DataFrame, banding: Banding
) -> DataFrame:
    """Count each document's shingles that occur in another input group, as ``n_common``."""
    doc_groups = materialize(doc_groups, "crowd")
    docs = lookup_join(texts, doc_groups, ["doc_id"], "inner").dropDuplicates(
        ["doc_id"]
    )
    schema = "doc_id bigint, group_id bigint, shingles array<bigint>"
    sets = materialize(map_batches(docs, banding.list_shingles, schema), "shingles")
    shingles = sets.select("doc_id", "group_id", F.explode("shingles").alias("shingle"))
    flagged = shingles.groupBy("shingle").agg(
        (F.min("group_id") < F.max("group_id")).alias("spans")
    )
    shared_shingles = materialize(
        flagged.filter("spans").drop("spans"), "common-shingles"
    )
    matched = lookup_join(shingles, shared_shingles, ["shingle"], "left_semi")
    return materialize(
        matched.groupBy("doc_id").agg(F.count("*").alias("n_common")), "overlaps"
    )


def _pairs_across(members: DataFrame, banding: Banding) -> DataFrame:
    """Return cross-group candidate pairs that share a bucket, each from only one LSH table.

    Every such pair has at least one ``is_outsider`` member, so the left side of the self-join
    needs only those rows. Each bucket is joined in tiles to limit skew.
    """
    tile_keys = ["key", "row", "column"]

    def partition_by_tile(
        df: DataFrame, hash_axis: str, fanout_axis: str, summary_col: str
    ) -> DataFrame:
        replicated = df.withColumnRenamed("summary", summary_col).selectExpr(
            "*",
            f"pmod(xxhash64(doc_id), n_{hash_axis}s) AS `{hash_axis}`",
            f"explode(sequence(0L, n_{fanout_axis}s - 1)) AS `{fanout_axis}`",
        )
        return replicated.repartition(task_count(members.sparkSession), *tile_keys)

    left = partition_by_tile(members.filter("is_outsider"), "row", "column", "a").alias(
        "seeker"
    )
    right = partition_by_tile(members, "column", "row", "b").alias("partner")
    shared_halves = "array_intersect(seeker.halves, partner.halves)"
    return (
        left.join(right.hint("merge"), tile_keys)
        .filter("seeker.group_id != partner.group_id")
        .filter("seeker.doc_id < partner.doc_id OR NOT partner.is_outsider")
        .filter(_is_candidate_pair(banding))
        .filter(f"key = xxhash64(get({shared_halves}, 0), get({shared_halves}, 1))")
        .selectExpr("seeker.doc_id AS node", "partner.doc_id AS other")
    )


def _build_set_summaries(sets: DataFrame) -> DataFrame:
    return sets.select("doc_id", F.struct("n_shingles", "parity").alias("summary"))


def _is_candidate_pair(banding: Banding) -> Column:
    """Check whether summaries ``a`` and ``b`` allow a small enough symmetric difference."""
    hamming = " + ".join(
        f"bit_count(a.parity[{n}] ^ b.parity[{n}])" for n in range(PARITY_WORDS)
    )
    limit = f"{100 - banding.percent} * (a.n_shingles + b.n_shingles)"
    lower_bounds = "abs(a.n_shingles - b.n_shingles)", hamming
    predicates = (
        f"{100 + banding.percent} * ({bound}) <= {limit}" for bound in lower_bounds
    )
    return F.expr(" AND ".join(predicates))


def _confirmed(pairs: DataFrame, texts: DataFrame, banding: Banding) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, shuffling only the candidates' texts."""
    pairs = materialize(pairs, "candidates")
    if pairs.isEmpty():
        return pairs
    doc_ids = pairs.select(
        F.explode(F.array("node", "other")).alias("doc_id")
    ).distinct()
    can_broadcast = fits_broadcast(pairs, allowance=0.5)
    docs = lookup_join(
        texts, doc_ids, ["doc_id"], "left_semi", can_broadcast
    ).dropDuplicates(["doc_id"])
    docs = materialize(docs, "paired-texts")
    with_other = lookup_join(
        pairs, docs.toDF("other", "other_text"), ["other"], "inner", False
    )
    with_both = with_other.join(docs.toDF("node", "text"), "node")
    return map_batches(with_both, banding.confirm, "node bigint, other bigint")


def _assign_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to the smallest node in its connected component."""
    components = connected_components(edges)
    if components.isEmpty():
        return components
    min_nodes = components.groupBy("component").agg(F.min("node"))
    assignments = remap_values(
        components, ["component"], min_nodes, fits_broadcast(components)
    )
    return materialize(assignments, "groups")

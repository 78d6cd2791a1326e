"""Near-duplicate document detection using bottom-k sketches with exact verification.

1. Sketch every text. Texts with identical shingle sets are linked immediately and reduced to one representative.
2. Build an inverted index on sketch values to find overlapping sketches. Near duplicates share so many values that
   each text only needs indexing under its rarest ones (prefix filtering), so common phrases don't inflate the index.
3. Posting lists that are still long come from large families of duplicates. Verify each member against the family's
   leader, its most typical text. Members that pass take the leader's label and are no longer compared with each other.
4. Within the ``tiles`` of each posting list, use the union-sketch estimate to select candidates that may have a link
   outside their family. Most families are singletons.
5. Fetch the text only for those candidates and for families with members that failed verification. Filter pairs by
   the estimate, verify links on the full shingle sets, and group them by connected components.

Candidate pairs are never materialized. The cost is quadratic only in similar texts that are not linked to the same
leader, since any two of them might be near duplicates. That work is spread across tasks in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log2,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from lotbook.llm import tiles
from lotbook.llm.batches import split_batches
from lotbook.llm.columns import long_id, text_or_empty, total
from lotbook.llm.sketches import Similarity, sorted_hashes
from lotbook.llm.tables import filter_by_id, read_documents
from lotbook.operators.components import connected_components, union_components
from lotbook.operators.joins import find_hot_keys, join_dimension, join_salted
from lotbook.session import StageFn, staged, staging
from lotbook.workers import Batches, map_batches

# variant is a hash of the text that distinguishes different texts sharing a doc_id.
_TEXT_KEY = ["doc_id", "variant"]
_SKETCH_SCHEMA = (
    "doc_id long, variant int, n_shingles long, digest binary, sketch array<long>"
)
_MEMBER_COLUMNS = [*_TEXT_KEY, "n_shingles", "label"]
_MEMBER_SCHEMA = "group long, doc_id long, variant int, n_shingles long, label long"


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return docs.select(
        long_id(), F.hash(text).alias("variant"), text.cast("binary").alias("text")
    )


def _compute_sketches(similarity: Similarity, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        hashes = [
            sorted_hashes(similarity.shingles(text))
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                "n_shingles": list(map(len, hashes)),
                "digest": [
                    xxhash.xxh3_128_digest(values.tobytes()) for values in hashes
                ],
                "sketch": pa.array(
                    [values[: similarity.sketch_size] for values in hashes],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _build_shingle_sets(
    docs: DataFrame, similarity: Similarity, stage: StageFn
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle count and digest, and each distinct set's representative, sketch and row count."""
    with staging(docs.sparkSession) as stage_temp:
        sketches = stage_temp(
            map_batches(
                _select_keyed_texts(docs),
                partial(_compute_sketches, similarity),
                _SKETCH_SCHEMA,
            )
        )
        linkable = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        representative = F.min(struct(*_TEXT_KEY, "n_shingles", "sketch")).alias(
            "first"
        )
        shingle_sets = (
            linkable.groupBy("digest")
            .agg(representative, count("*").alias("copies"))
            .select("digest", "copies", "first.*")
        )
        return stage(sketches.select("doc_id", "n_shingles", "digest")), stage(
            shingle_sets
        )


def _find_exact_duplicate_links(rows: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    representatives = shingle_sets.where(col("copies") > 1).select(
        "digest", col("doc_id").alias("first_id")
    )
    return join_salted(
        rows.select("digest", "doc_id"), representatives, ["digest"], "inner"
    ).select("first_id", "doc_id")


def _find_shared_postings(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the sketch values each text shares with a text of compatible size, with their document frequencies.

    Hot values, common enough to fill a task, are not counted exactly. They only need to sort after all other values.
    """
    postings = shingle_sets.select(
        *_TEXT_KEY, col("n_shingles").alias("size"), explode("sketch").alias("value")
    )
    is_hot = isnotnull("_parts")
    size = col("size")
    flagged = postings.join(find_hot_keys(postings, ["value"]), "value", "left")
    by_size = Window.partitionBy("value", "salt").orderBy("size")
    doc_frequency = count("*").over(
        by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prev_size = lag(size).over(by_size)
    next_size = lead(size).over(by_size)
    percent = similarity.percent
    counted = flagged.withColumn("salt", when(is_hot, col("variant"))).select(
        *_TEXT_KEY,
        "value",
        coalesce(col("_parts") * (1 << 40), doc_frequency).alias("holders"),
        (
            is_hot
            | (100 * prev_size >= percent * size)
            | (100 * size >= percent * next_size)
        ).alias("is_shared"),
    )
    return counted.where("is_shared").drop("is_shared")


def _log_quantize(value: Column) -> Column:
    """Quantize to 16 bits on a log scale. This is monotonic, so similarity estimates can only increase, slightly."""
    return floor((log2(greatest(value, lit(1 << 31))) - 47) * 2047).cast("short")


def _build_prefix_index(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the candidate texts, each with the prefix of sketch values to index it under.

    Under a global ordering, two sketches with m values in common share one among their first n - m + 1, where n is
    the number of values that could be shared. Values are ordered rarest first. ``typicality`` increases with the
    number of other sketches that contain a text's rarest values.
    """
    by_rarity = sort_array(collect_list(struct("holders", "value"))).alias("shared")
    # A text's few postings are in different partitions, so map-side aggregation would not reduce this shuffle.
    texts = (
        _find_shared_postings(shingle_sets, similarity)
        .repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY)
        .agg(by_rarity)
    )
    quantized = shingle_sets.select(
        *_TEXT_KEY, "n_shingles", transform("sketch", _log_quantize).alias("sketch")
    )

    min_overlap = least(
        lit(similarity.least_shared), ceil(F.size("sketch") * similarity.percent / 100)
    )
    prefix = F.slice(
        "shared", 1, greatest(F.size("shared") - min_overlap + 1, lit(0)).cast("int")
    )
    typicality = total(prefix["holders"], lambda doc_frequency: doc_frequency).alias(
        "typicality"
    )
    prefix_index = texts.join(quantized, _TEXT_KEY).select(
        *quantized.columns, prefix["value"].alias("lists"), typicality
    )
    return prefix_index.where(F.size("lists") > 0)


def _build_leader_tiles(
    prefix_index: DataFrame, stage: StageFn, block_texts: int
) -> DataFrame:
    """Build tiles that pair each text in an oversized posting list with the leader of its largest list."""
    postings = prefix_index.select(
        *_TEXT_KEY, "n_shingles", "typicality", explode("lists").alias("value")
    )
    posting_lists = postings.groupBy("value").agg(
        F.sum(tiles.weight(block_texts)).alias("weight"),
        F.max(struct("typicality", *_TEXT_KEY)).alias("leader"),
    )
    with_leaders = join_dimension(
        postings,
        stage(posting_lists.where(col("weight") > block_texts)),
        ["value"],
        "inner",
    )
    assignments = with_leaders.groupBy(*_TEXT_KEY).agg(
        F.max(struct("weight", "leader")).alias("choice")
    )
    tile_key = (
        col("choice.leader.doc_id").alias("group"),
        lit(0).cast("long").alias("low_block"),
        (1 + tiles.assign_block(ceil(col("choice.weight") / block_texts))).alias(
            "high_block"
        ),
    )
    members = assignments.select(*tile_key, *_TEXT_KEY, "choice.leader").where(
        col("doc_id") != col("group")
    )
    sides = array(
        struct(col("low_block").alias("block"), "leader.doc_id", "leader.variant"),
        struct(col("high_block").alias("block"), *_TEXT_KEY),
    )
    return (
        members.select(*tiles.TILE_KEY, inline(sides))
        .distinct()
        .withColumn("label", col("doc_id"))
    )


def _assign_labels(
    prefix_index: DataFrame, leader_tiles: DataFrame, leader_links: DataFrame
) -> DataFrame:
    """Set family to the leader each text was compared with, and label to that leader if the link was verified.

    Both default to the text's own doc_id. ``is_led`` is false for texts that are not in any leader tile.
    """
    families = leader_tiles.selectExpr("doc_id", "group AS family")
    assignments = families.unionByName(
        leader_links.selectExpr("other AS doc_id", "one AS label"),
        allowMissingColumns=True,
    )
    leaders = assignments.groupBy("doc_id").agg(
        F.min("family").alias("family"), F.min("label").alias("label")
    )
    filled_columns = {name: coalesce(name, "doc_id") for name in ("family", "label")}
    return prefix_index.join(leaders, "doc_id", "left").withColumns(
        {**filled_columns, "is_led": isnotnull("family")}
    )


def _filter_candidate_pairs(
    similarity: Similarity,
    sizes: np.ndarray,
    sketches: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass the size and sketch filters, in descending order of estimated similarity."""
    compatible = np.flatnonzero(similarity.sizes_fit(sizes[left], sizes[right]))
    estimates = similarity.estimates(
        sketches[left[compatible]], sketches[right[compatible]]
    )
    ranked = compatible[
        np.argsort(-estimates, kind="stable")[: np.count_nonzero(estimates)]
    ]
    return left[ranked], right[ranked]


def _regroup_candidates(similarity: Similarity, rows: pa.Table) -> pa.Table:
    """Return the members with a candidate match, grouped by the minimum family id in their connected component.

    The many posting lists that similar texts share then yield the same group, so each text is fetched once for it.
    """
    sizes = rows["n_shingles"].to_numpy()
    roots = np.arange(len(rows))
    sketches = similarity.matrix(pc.list_flatten(rows["sketch"]).to_numpy(), sizes)
    for left, right in tiles.iter_candidate_pairs(rows, "family"):
        disconnected = roots[left] != roots[right]
        roots = union_components(
            roots,
            *_filter_candidate_pairs(
                similarity, sizes, sketches, left[disconnected], right[disconnected]
            ),
        )
    families = rows["family"].to_numpy()
    min_family = families.copy()
    np.minimum.at(min_family, roots, families)
    members = rows.select(_MEMBER_COLUMNS).add_column(
        0, "group", pa.array(min_family[roots])
    )
    return members.filter(np.bincount(roots)[roots] > 1)


def _find_tile_links(
    similarity: Similarity, tile: pa.Table
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of verified links between labels, checking the most likely pairs first."""
    shingle_sets = [similarity.shingles(text) for text in tile["text"].to_pylist()]
    sizes = np.array(list(map(len, shingle_sets)))
    labels = tile["label"].to_numpy()
    values = np.concatenate(
        [sorted_hashes(shingles)[: similarity.sketch_size] for shingles in shingle_sets]
    )
    sketches = similarity.matrix(values, sizes)
    components = labels.copy()
    for left_indices, right_indices in tiles.iter_candidate_pairs(tile):
        disconnected = components[left_indices] != components[right_indices]
        for left, right in zip(
            *_filter_candidate_pairs(
                similarity,
                sizes,
                sketches,
                left_indices[disconnected],
                right_indices[disconnected],
            )
        ):
            if components[left] != components[right] and similarity.links(
                shingle_sets[left], shingle_sets[right]
            ):
                components[components == components[right]] = components[left]
                yield labels[left], labels[right]


def _verify_links(
    docs: DataFrame, tiled: DataFrame, similarity: Similarity
) -> DataFrame:
    """Fetch the texts for staged tiles and compare their full shingle sets."""

    def verify_tiles(rows: pa.Table) -> pa.Table:
        ranges = pairwise(tiles.find_group_bounds(rows, tiles.TILE_KEY))
        links = [
            link
            for start, end in ranges
            for link in _find_tile_links(similarity, rows[start:end])
        ]
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    texts = _select_keyed_texts(filter_by_id(docs, tiled)).dropDuplicates(_TEXT_KEY)
    return tiles.map_tiles(
        tiled.join(texts, _TEXT_KEY), verify_tiles, "one long, other long"
    )


def _find_near_duplicate_links(
    docs: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    stage: StageFn,
    block_texts: int,
) -> DataFrame:
    prefix_index = stage(_build_prefix_index(shingle_sets, similarity))
    leader_tiles = stage(_build_leader_tiles(prefix_index, stage, block_texts))
    leader_links = stage(_verify_links(docs, leader_tiles, similarity))
    labeled = stage(_assign_labels(prefix_index, leader_tiles, leader_links))

    postings = labeled.select(
        explode("lists").alias("group"), *_MEMBER_COLUMNS, "family", "sketch"
    )
    posting_tiles = tiles.replicate_to_tiles(
        postings, stage, block_texts, label="family"
    )
    candidates = tiles.map_tiles(
        posting_tiles, partial(_regroup_candidates, similarity), _MEMBER_SCHEMA
    )
    members = stage(
        candidates.union(
            labeled.where("is_led").select("family", *_MEMBER_COLUMNS)
        ).distinct()
    )
    return leader_links.union(
        _verify_links(
            docs,
            stage(tiles.replicate_to_tiles(members, stage, block_texts)),
            similarity,
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = tiles.BLOCK_TEXTS,
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning doc_id, n_shingles, component_id and kept.

    component_id is the minimum doc_id in the row's connected component, and kept is true if that is the row's own id.

    Null and empty texts have no shingles or links. Rows with a null doc_id have no links and are kept. Rows sharing
    a doc_id are treated as one document with the links of all its texts. Texts are never truncated, and only doc_id
    and text are read. ``block_texts`` controls how work is split across tasks and does not affect the result.
    """
    docs = docs.select("doc_id", "text")
    with staging(docs.sparkSession) as stage:
        rows, shingle_sets = _build_shingle_sets(docs, similarity, stage)
        near_links = _find_near_duplicate_links(
            docs, shingle_sets, similarity, stage, block_texts
        )
        components = connected_components(
            _find_exact_duplicate_links(rows, shingle_sets).union(near_links)
        )
        component = coalesce("component", "doc_id")
        groups = rows.join(components, col("doc_id") == col("node"), "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return staged(groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the lowest doc_id in each ``find_near_duplicate_groups`` group, with its original columns.

    If several rows share that doc_id, keep the one whose text sorts first.
    """
    groups = find_near_duplicate_groups(docs, similarity).where(
        col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = staged(id_stats.where(~col("kept") | (col("rows") > 1)))
    duplicate_id_rows = filter_by_id(docs, affected_ids.where("kept"))
    deduplicated = (
        duplicate_id_rows.groupBy("doc_id")
        .agg(min_by(struct("*"), text_or_empty()).alias("row"))
        .select("row.*")
    )
    return filter_by_id(docs, affected_ids, listed=False).union(deduplicated)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents using two-word shingles, which also match texts with many scattered edits."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), Similarity(shingle_words=2)
    )

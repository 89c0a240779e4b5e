"""Cluster exact and near duplicates using bottom-k sketches and exact Jaccard similarity.

No step produces a row per document pair, and no task holds more than two blocks of documents.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Near duplicates share most of their sketch values, so they must share one of their rarest. Only
   those values are added to the inverted index (prefix filtering), which excludes boilerplate.
   Most documents appear in no posting list.
3. Each posting list has a leader, its most typical document. A document is assigned to the leader
   of its longest list, and is compared with that leader and with one block of the other documents
   assigned to it. A cluster of duplicates is therefore linked in time linear in its size.
4. Where a posting list still spans several components, most unmatched documents have too many
   unique shingles to be near duplicates and are pruned. The others are compared with the rest of
   the list, block by block, so no match is missed. This is the only step that can be superlinear:
   its cost is the number of those documents times the length of the list.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from buyerlens.llm.arrays import lengths_to_offsets
from buyerlens.llm.bottom_k import NearDuplicateMatcher, SimilarityConfig, shingle_sets
from buyerlens.llm.components import connected_components
from buyerlens.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    select_keyed_texts,
    map_batches,
    store,
    storing_only_the_result,
)
from buyerlens.operators.joins import lookup_join

# Target number of documents per block. Blocks are smaller if they would exceed the shingle limit.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 19


@storing_only_the_result
def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's connected component of near duplicates,
    and ``kept`` is true for the document with that id. Texts are split into words on ASCII
    whitespace, and A-Z is lowercased.

    A null or blank text has no shingles and is never matched. A row with a null id is never matched
    either; it is kept and has a null component. Rows that share an id are treated as one document,
    which can match on any of their texts. Other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    sketches = _sketches(texts, similarity)
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    first_doc = F.min(struct("doc_id", "row")).alias("first")
    representatives = store(eligible.groupBy("set_digest").agg(first_doc))
    exact_matches = lookup_join(
        eligible.select("set_digest", "doc_id"), representatives, "set_digest"
    )
    deduplicated = eligible.join(
        representatives.select("first.row"), "row", "left_semi"
    )

    entries = _build_inverted_index(deduplicated)
    members = _build_full_shingle_sets(texts, eligible, entries, similarity)
    assignments = _assign_blocks(
        members.select("row", "doc_id", "n_shingles", col("home").alias("cell"))
    )
    edges = _link_tiles(_build_leader_tiles(assignments), members, similarity)
    components = connected_components(
        exact_matches.select("doc_id", "first.doc_id").union(edges)
    )
    unresolved = _find_unresolved_entries(
        entries, _with_component_id(assignments, components), members, similarity
    )
    if not unresolved.isEmpty():
        edges = _link_tiles(_tiles_across_blocks(unresolved), members, similarity)
        components = connected_components(components.union(edges))

    clustered = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per ``near_duplicates`` component.

    If several rows share the kept id, one whose text sorts last is kept. All rows with a null id
    are kept.
    """
    duplicate_ids = (
        near_duplicates(docs, similarity)
        .filter(~col("kept"))
        .select("doc_id")
        .distinct()
    )
    has_id = col("doc_id").isNotNull()
    wrapped = docs.filter(has_id).select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    ranked = lookup_join(wrapped, duplicate_ids, "doc_id", "left_anti").withColumn(
        "number", row_number
    )
    return ranked.filter(col("number") == 1).select("row.*").union(docs.filter(~has_id))


def _sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's sketch and ``row`` id, materialized to keep the ids stable."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(hashes) for hashes in shingles])
        return {
            **{column: batch[column] for column in DOCUMENT_KEY},
            "n_shingles": sizes,
            "set_digest": [xxh3_128_digest(hashes.tobytes()) for hashes in shingles],
            "fewest_shared": similarity.fewest_shared(sizes),
            "sketch": [hashes[: similarity.sketch_size] for hashes in shingles],
        }

    schema = """
        doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary,
        fewest_shared int, sketch array<bigint>
    """
    sketches = map_batches(texts, sketch_batch, schema)
    return store(sketches.withColumn("row", monotonically_increasing_id()))


@storing_only_the_result
def _build_inverted_index(sketches: DataFrame) -> DataFrame:
    """Build an inverted index of sketch values, keeping posting lists with two or more entries.

    Each entry has a ``value``, a ``row`` and its list's ``head`` (length and leader). Prefix
    filtering is safe because two sketches with t values in common must share one outside the
    t - 1 most frequent of each.
    """
    sketch_size = size("sketch").alias("retained")
    values = store(
        sketches.select(
            "row", "fewest_shared", sketch_size, explode("sketch").alias("value")
        )
    )
    frequencies = store(values.groupBy("value").count().filter(col("count") > 1))
    shared_by_row = lookup_join(values, frequencies, "value").groupBy(
        "row", "fewest_shared"
    )
    sorted_values = shared_by_row.agg(
        sort_array(collect_list(struct("count", "value")))["value"].alias("values"),
        (F.sum("count") / F.max("retained")).alias("typicality"),
    )
    prefix_length = greatest(size("values") - col("fewest_shared") + 1, lit(0))
    prefix_value = explode(F.slice("values", 1, prefix_length)).alias("value")
    entries = store(sorted_values.select("row", "typicality", prefix_value))
    leader = F.max(struct("typicality", "row"))["row"]
    header = struct(count("*").alias("length"), leader.alias("leader"))
    headers = (
        entries.groupBy("value")
        .agg(header.alias("head"))
        .filter(col("head.length") > 1)
    )
    return lookup_join(entries.select("value", "row"), headers, "value")


def _build_full_shingle_sets(
    texts: DataFrame,
    sketches: DataFrame,
    entries: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each indexed document with all its ``shingles`` and its assigned leader (``home``)."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        passthrough = {
            column: batch[column] for column in ("row", "doc_id", "n_shingles", "home")
        }
        return {**passthrough, "shingles": shingles}

    leaders = entries.groupBy("row").agg(F.max("head")["leader"].alias("home"))
    candidates = sketches.select("row", "n_shingles", *DOCUMENT_KEY).join(
        leaders, "row"
    )
    candidate_texts = lookup_join(texts, candidates, DOCUMENT_KEY).dropDuplicates(
        list(DOCUMENT_KEY)
    )
    schema = "row bigint, doc_id bigint, n_shingles bigint, home bigint, shingles array<bigint>"
    return store(map_batches(candidate_texts, shingle_batch, schema))


def _block_capacity_fraction() -> Column:
    return greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each ``cell`` into as many blocks as it needs, adding a ``block`` column."""
    block_counts = members.groupBy("cell").agg(
        ceil(F.sum(_block_capacity_fraction())).alias("blocks")
    )
    with_block_counts = lookup_join(members, block_counts, "cell")
    return store(with_block_counts.withColumn("block", pmod(xxhash64("row"), "blocks")))


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows, components.toDF("doc_id", "component_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _build_leader_tiles(places: DataFrame) -> DataFrame:
    """Build one all-pairs comparison tile for each block and its leader."""
    tile = struct("cell", "block").alias("tile")
    tile_rows = places.select(
        tile, explode(array("row", "cell")).alias("row")
    ).distinct()
    return tile_rows.withColumns(
        {"group": col("row"), "asks": lit(True), "answers": lit(True)}
    )


@storing_only_the_result
def _find_unresolved_entries(
    entries: DataFrame,
    places: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return entries that may still match in another component and block of their posting list."""
    candidates = _filter_unresolved_lists(
        entries.select("value", "row").join(places, "row")
    )
    if candidates.isEmpty():
        return candidates
    shingles = members.join(candidates, "row", "left_semi").select(
        "row", explode("shingles")
    )
    doc_freqs = (
        shingles.toDF("row", "shingle")
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), count("*").alias("holders"))
    )
    unique_counts = (
        doc_freqs.filter(col("holders") == 1)
        .groupBy("row")
        .agg(count("*").alias("private"))
    )
    # Jaccard upper bound: assume the list's smallest set has all of a document's shared shingles.
    max_overlap = col("n_shingles") - coalesce("private", lit(0))
    min_union = col("n_shingles") + col("smallest") - max_overlap
    can_match = 100 * max_overlap >= similarity.min_percent * min_union
    return _filter_unresolved_lists(
        candidates.join(unique_counts, "row", "left").filter(can_match)
    )


def _filter_unresolved_lists(entries: DataFrame) -> DataFrame:
    """Keep entries whose posting list spans multiple components and blocks.

    Adds ``smallest``, the size of the smallest shingle set in the list.
    """

    def has_multiple(column: str) -> Column:
        return F.min(column) != F.max(column)

    entries = store(
        entries.select("value", "row", "n_shingles", "component_id", "cell", "block")
    )
    is_unresolved = has_multiple("component_id") & (
        has_multiple("cell") | has_multiple("block")
    )
    min_sizes = entries.groupBy("value").agg(
        when(is_unresolved, F.min("n_shingles")).alias("smallest")
    )
    return store(lookup_join(entries, min_sizes.dropna(), "value"))


def _tiles_across_blocks(entries: DataFrame) -> DataFrame:
    """Build a comparison tile for each pair of blocks that may contain different components.

    A tile includes only documents that share a posting list. Each leader's documents are first
    repartitioned: every large component gets its own cell, which needs no internal comparisons,
    and the remaining documents share another.
    """
    group_keys = ["home", "component_id"]
    members = entries.select(
        "row", "n_shingles", "component_id", col("cell").alias("home")
    )
    members = members.distinct()
    large_component_id = when(
        F.sum(_block_capacity_fraction()) >= 1 / 8, col("component_id")
    ).alias("settled")
    cells = members.groupBy(group_keys).agg(
        struct("home", large_component_id).alias("cell")
    )
    assignments = _assign_blocks(store(lookup_join(members, cells, group_keys))).select(
        "row", "cell", "block"
    )
    assigned_entries = store(
        entries.select("value", "row", "component_id").join(assignments, "row")
    )

    cells_by_value = assigned_entries.select("value", "cell").distinct()
    blocks_by_value = assigned_entries.select("value", "cell", "block").distinct()
    candidate_blocks = (
        cells_by_value.join(cells_by_value.toDF("value", "other"), "value")
        .filter(coalesce(col("cell.settled") != col("other.settled"), lit(True)))
        .join(blocks_by_value.toDF("value", "other", "other_block"), ["value", "other"])
    )
    this_block = struct("cell", "block")
    other_block = struct(col("other").alias("cell"), col("other_block").alias("block"))
    tile_rows = lookup_join(
        assigned_entries, candidate_blocks, ["value", "cell"]
    ).select(
        array(least(this_block, other_block), greatest(this_block, other_block)).alias(
            "tile"
        ),
        "row",
        col("component_id").alias("group"),
        (this_block <= other_block).alias("asks"),
        (this_block >= other_block).alias("answers"),
    )
    return store(tile_rows.distinct())


def _link_tiles(
    tile_rows: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        hashes = pc.list_flatten(tile["shingles"])
        sizes = pc.list_value_length(tile["shingles"])
        matcher = NearDuplicateMatcher(
            hashes.to_numpy(), lengths_to_offsets(sizes.to_numpy()), similarity
        )
        return _link_tile(tile, matcher)

    tiles = lookup_join(
        tile_rows, members.select("row", "doc_id", "shingles"), "row"
    ).groupBy("tile")
    return tiles.applyInArrow(find_edges, "one bigint, other bigint")


def _link_tile(tile: pa.Table, matcher: NearDuplicateMatcher) -> pa.Table:
    """Return one verified edge per merge of two groups, so a tile has fewer edges than rows."""
    ids, groups, is_candidate = (
        tile[name].to_numpy().copy() for name in ("doc_id", "group", "answers")
    )
    src_ids, dst_ids = [], []
    for query_idx in np.flatnonzero(tile["asks"]):
        is_candidate[query_idx] = False
        matches = matcher.near_copies(
            query_idx, np.flatnonzero(is_candidate & (groups != groups[query_idx]))
        )
        if len(matches):
            matched_groups, first_indices = np.unique(
                groups[matches], return_index=True
            )
            groups[np.isin(groups, matched_groups)] = groups[query_idx]
            src_ids += [ids[query_idx]] * len(matched_groups)
            dst_ids += list(ids[matches[first_indices]])
    return pa.table(
        {"one": pa.array(src_ids, pa.int64()), "other": pa.array(dst_ids, pa.int64())}
    )

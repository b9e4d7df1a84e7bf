"""Near-duplicate detection using bottom-k MinHash sketches with a single hash function.

1. Sketch each document as its ``k`` smallest shingle hashes. Documents with identical shingle sets
   are deduplicated to one representative.
2. Build an inverted index of sketch values with prefix filtering. Any pair that can pass the
   similarity estimate shares one of the rarest values of both sketches, so only those are indexed,
   which keeps boilerplate out of the posting lists.
3. Merge posting lists with the same centre (the member with the most sketch overlaps) into a
   *neighbourhood*, and split it into blocks. Within a block, filter candidates by the union-sketch
   estimate, then verify edges by exact Jaccard similarity on the full sets.
4. Compare the blocks of a large neighbourhood with each other, but only for documents that step 3
   left in different components. A large cluster of near-duplicates is never expanded into pairs,
   and no posting list is truncated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.llm.batches import struct_array, make_text_udf
from hangarcast.llm.components import connected_components
from hangarcast.llm.kernels import bottom_k
from hangarcast.llm.kernels.arrays import lengths_to_offsets, from_lists, to_lists
from hangarcast.llm.tables import (
    WorkTables,
    join_salting_hot_keys,
    deduplicate_by_doc_id,
    repartition_for_parallelism,
)
from hangarcast.operators.joins import broadcast_if_small, salted_left_join

# A document takes one block slot per this many shingles, so blocks hold fewer long documents.
_SHINGLES_PER_SLOT = 8192


@dataclass(frozen=True)
class SimilaritySettings:
    """The similarity threshold and candidate search parameters.

    ``miss_chance`` bounds the false-negative probability of the sketches for a pair exactly at the
    threshold; it falls steeply above it. ``block_size`` affects performance but never the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    sketch_size: int = 64
    miss_chance: float = 1e-7
    block_size: int = 128

    @property
    def least_matches(self) -> int:
        """The minimum number of shared values in a full union sketch for a pair to be verified."""
        return bottom_k.least_matches(
            self.sketch_size, self.min_percent / 100, self.miss_chance
        )


def near_duplicate_groups(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Shingles are the distinct n-grams of ``shingle_words`` words, split on ASCII whitespace with
    A-Z lowercased; a shorter text is one shingle. Two documents are linked if their Jaccard
    similarity is at least ``min_percent`` percent. ``component_id`` is the smallest id in the
    connected component, and that document is marked ``kept``.

    Null or blank texts have no shingles and no links. Rows with the same id are deduplicated to
    the one with the greatest text. Rows with a null id are kept, unlinked, with a null component.
    Other columns are ignored, and an empty table gives an empty result.
    """
    tables = WorkTables(documents.sparkSession, "near-duplicates")
    texts = deduplicate_by_doc_id(documents)
    sketches = tables.keep(
        texts.select("doc_id", _sketch(settings).alias("s")).select("doc_id", "s.*")
    )
    is_comparable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    representatives = tables.keep(
        sketches.filter(is_comparable)
        .groupBy("fingerprint", "n_shingles", "sketch")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    components = _find_components(texts, representatives, settings, tables)
    component_lookup = _with_component(representatives, components).select(
        "fingerprint", "component"
    )
    members = sketches.select(
        "doc_id",
        "n_shingles",
        F.when(is_comparable, F.col("fingerprint")).alias("fingerprint"),
    )
    component_id = F.coalesce("component", "doc_id")
    result = tables.keep(
        salted_left_join(
            members, component_lookup, ["fingerprint"], row_id="doc_id"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
    )
    tables.drop_all_but(result)
    return result


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows of the documents that ``near_duplicate_groups`` keeps, with all columns."""
    duplicate_ids = (
        near_duplicate_groups(documents, settings)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    deduplicated = documents.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()), "doc_id", "anti"
    )
    return deduplicated.to(documents.schema)


def _find_components(
    texts: DataFrame,
    representatives: DataFrame,
    settings: SimilaritySettings,
    tables: WorkTables,
) -> DataFrame:
    """Return ``(node, parent)`` for each representative connected to one with a smaller id."""
    members = tables.keep(_build_neighbourhoods(representatives, settings, tables))
    sizes = tables.keep(members.groupBy("centre").agg(F.sum("places").alias("size")))
    members = join_salting_hot_keys(members, sizes, "centre", "size", row_id="doc_id")
    block_id = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / settings.block_size))
    members, metrics = tables.keep_measured(
        members.withColumn("block", block_id),
        crowded=F.count_if(F.col("size") > settings.block_size),
    )
    multi_block_members = members.filter(F.col("size") > settings.block_size)

    candidates = tables.keep(
        _filter_tiles_by_sketch(
            _build_intra_block_tiles(members), representatives, settings
        )
    )
    required_ids, n_required = tables.keep_counted(
        candidates.select("doc_id")
        .union(multi_block_members.select("doc_id"))
        .distinct()
    )
    required_texts = texts.join(
        broadcast_if_small(required_ids, n_required), "doc_id", "semi"
    )
    shingle_sets = tables.keep(
        required_texts.select("doc_id", _shingle_set(settings).alias("values"))
    )
    edges, n_edges = tables.keep_counted(_verify(candidates, shingle_sets, settings))
    components = connected_components(edges, n_edges, tables)
    if not metrics["crowded"]:
        return components

    cross_tiles = _build_cross_block_tiles(
        _with_component(multi_block_members, components), settings, tables
    )
    cross_edges, n_cross_edges = tables.keep_counted(
        _verify(
            _filter_tiles_by_sketch(cross_tiles, representatives, settings),
            shingle_sets,
            settings,
        )
    )
    if not n_cross_edges:
        return components
    return connected_components(
        components.union(cross_edges), n_edges + n_cross_edges, tables
    )


def _sketch(settings: SimilaritySettings) -> Column:
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_sets = bottom_k.shingle_sets(texts, settings.shingle_words)
        return struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            fingerprint=pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            sketch=_as_lists(
                [hashes[: settings.sketch_size] for hashes in shingle_sets]
            ),
        )

    return make_text_udf(
        sketch, "n_shingles long, fingerprint binary, sketch array<long>"
    )("text")


def _shingle_set(settings: SimilaritySettings) -> Column:
    def shingle_set(texts: pa.Array) -> pa.Array:
        return _as_lists(bottom_k.shingle_sets(texts, settings.shingle_words))

    return make_text_udf(shingle_set, "array<long>")("text")


def _as_lists(rows: list[np.ndarray]) -> pa.ListArray:
    return to_lists(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _build_neighbourhoods(
    representatives: DataFrame, settings: SimilaritySettings, tables: WorkTables
) -> DataFrame:
    """Return ``(centre, doc_id, places)``. Any pair that can pass the estimate shares a centre."""
    sketch_values = representatives.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    doc_frequencies = tables.keep(
        sketch_values.groupBy("value").count().filter(F.col("count") > 1)
    )
    shared_values = (
        join_salting_hot_keys(
            sketch_values, doc_frequencies, "value", "count", row_id="doc_id"
        )
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
                "by_rarity"
            ),
            F.sum("count").alias("overlaps"),
        )
    )
    # Prefix filter: if two sketches share `min_overlap` values, at least one of them is not among
    # the `min_overlap - 1` most frequent values of either sketch.
    sketch_length = F.least("n_shingles", F.lit(settings.sketch_size))
    min_overlap = F.ceil(sketch_length * settings.least_matches / settings.sketch_size)
    prefix_length = F.greatest(F.size("by_rarity") - min_overlap + 1, F.lit(0))
    postings = tables.keep(
        shared_values.select(
            "doc_id",
            "overlaps",
            F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places"),
            F.explode(F.slice("by_rarity", 1, prefix_length)).alias("value"),
        )
    )
    centre_id = F.max(F.struct("overlaps", "doc_id"))["doc_id"]
    centres = postings.groupBy("value").agg(
        centre_id.alias("centre"), F.count("*").alias("count")
    )
    centres = tables.keep(centres.filter(F.col("count") > 1))
    members = join_salting_hot_keys(
        postings, centres, "value", "count", row_id="doc_id"
    )
    return members.select("centre", "doc_id", "places").distinct()


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, adding the centre to each so that similar blocks get connected."""
    with_centre = members.select(
        F.xxhash64("centre", "block").alias("tile"),
        F.explode(F.array("doc_id", "centre")).alias("doc_id"),
    )
    return with_centre.distinct().withColumns(
        dict.fromkeys(["component", "side"], F.col("doc_id"))
    )


def _build_cross_block_tiles(
    members: DataFrame, settings: SimilaritySettings, tables: WorkTables
) -> DataFrame:
    """Build tiles that compare a neighbourhood's outliers with each other and all other members.

    Outliers are the members outside the neighbourhood's largest component. They are assigned to
    the first blocks. That component's blocks follow, and need not be compared with each other.
    """
    component_sizes = members.groupBy("centre", "component").agg(
        F.sum("places").alias("places")
    )
    main_size = F.max("places")
    layouts = component_sizes.groupBy("centre").agg(
        F.max(F.struct("places", "component"))["component"].alias("main"),
        F.ceil((F.sum("places") - main_size) / settings.block_size).alias(
            "stray_blocks"
        ),
        F.ceil(main_size / settings.block_size).alias("main_blocks"),
        F.sum("places").alias("count"),
    )
    layouts = tables.keep(layouts.filter(F.col("stray_blocks") > 0))
    with_layout = join_salting_hot_keys(
        members, layouts, "centre", "count", row_id="doc_id"
    )

    is_outlier = F.col("component") != F.col("main")
    doc_hash = F.xxhash64("doc_id")
    n_outlier_blocks = F.col("stray_blocks")
    n_main_blocks = F.col("main_blocks")
    block_id = F.when(is_outlier, F.pmod(doc_hash, n_outlier_blocks)).otherwise(
        n_outlier_blocks + F.pmod(doc_hash, n_main_blocks)
    )
    n_paired_blocks = F.when(is_outlier, n_outlier_blocks + n_main_blocks).otherwise(
        n_outlier_blocks
    )
    replicated = with_layout.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    return replicated.select(
        F.xxhash64(
            "centre", F.least(block_id, "other"), F.greatest(block_id, "other")
        ).alias("tile"),
        "doc_id",
        "component",
        F.when(block_id == F.col("other"), F.col("doc_id"))
        .otherwise(block_id)
        .alias("side"),
    )


def _filter_tiles_by_sketch(
    tiles: DataFrame, representatives: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Reduce each tile to the groups connected by estimated similarity, one new tile per group."""
    k = settings.sketch_size
    min_matches = settings.least_matches

    def filter_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        groups = _find_tile_groups(
            tile,
            bottom_k.make_sketch_predicate(*_unpack_tile_values(tile), k, min_matches),
        )
        member_keys = np.column_stack(
            [tile[name].to_numpy() for name in ("doc_id", "side")]
        )
        # Derive the tile id from its members, so a group found in several tiles is verified once.
        tile_ids = np.array(
            [xxhash.xxh3_64_intdigest(member_keys[group]) for group in groups],
            np.uint64,
        )
        candidates = tile.select(["doc_id", "component", "side"]).take(
            _concat_groups(groups)
        )
        return candidates.append_column(
            "tile", [np.repeat(tile_ids.view(np.int64), _group_sizes(groups))]
        )

    sketches = representatives.select("doc_id", F.col("sketch").alias("values"))
    grouped = repartition_for_parallelism(
        tiles.join(sketches, "doc_id"), "tile"
    ).groupBy("tile")
    schema = "doc_id long, component long, side long, tile long"
    return grouped.applyInArrow(filter_tile, schema).distinct()


def _verify(
    tiles: DataFrame, shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return ``(node, parent)`` edges to the smallest id connected by exact Jaccard, per tile."""
    min_percent = settings.min_percent

    def verify_tile(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        groups = [
            doc_ids[g]
            for g in _find_tile_groups(
                tile,
                bottom_k.make_jaccard_predicate(
                    *_unpack_tile_values(tile), min_percent
                ),
            )
        ]
        parents = np.repeat(
            np.array([group.min() for group in groups], np.int64), _group_sizes(groups)
        )
        return pa.table({"node": _concat_groups(groups), "parent": parents})

    grouped = repartition_for_parallelism(
        tiles.join(shingle_sets, "doc_id"), "tile"
    ).groupBy("tile")
    return grouped.applyInArrow(verify_tile, "node long, parent long")


def _unpack_tile_values(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = from_lists(tile["values"].combine_chunks())
    return values.to_numpy(), offsets


def _find_tile_groups(
    tile: pa.Table, predicate: bottom_k.SimilarityPredicate
) -> list[np.ndarray]:
    return bottom_k.find_connected_groups(
        tile["component"].to_numpy(), tile["side"].to_numpy(), predicate
    )


def _concat_groups(groups: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *groups])


def _group_sizes(groups: list[np.ndarray]) -> np.ndarray:
    return np.array([len(group) for group in groups], np.int64)

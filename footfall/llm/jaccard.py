"""Exact Jaccard similarity self-join on word shingles, using blocked sparse matrix multiplication.

Each distinct text is a row of the incidence matrix, and each shingle is a column. Multiplying the
matrix by its transpose gives all pairwise intersection sizes. Set size bounds prune rows that
cannot reach the threshold and group the rest into blocks so that every matching pair shares a
block. Multiplication runs only within blocks, in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from footfall.llm.batches import (
    Columns,
    map_groups,
    map_slices,
    build_output_schema,
    sanitize_text,
)
from footfall.llm.groups import find_tile_roots, with_component_ids, with_roots
from footfall.llm.shingles import overlap_counts, build_shingle_sets
from footfall.llm.tables import (
    Workspace,
    quoted_column_names,
    explode_buckets,
    fingerprint,
    disable_broadcast,
    hash_bucket,
    pack_other_columns,
    count_buckets,
    spread_join,
    materialize,
)
from footfall.operators.graphs import find_component_roots
from footfall.operators.ranking import top_per_group
from footfall.operators.sifting import split_by_key_bitmap
from footfall.operators.skew import detect_hot_keys, salted_join

# Bounds on the rows per tile side. The actual count depends on the number of shingles per row.
MIN_TILE_ROWS, MAX_TILE_ROWS = 16, 512
# The prefilter samples (100 - threshold) percent of the shingles, plus this margin.
SCREEN_MARGIN_PERCENT = 12


def _get_representative_rows(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's representative rows. The id in the join key avoids skew from duplicates."""
    keys = disable_broadcast(nodes.select(col("node").alias("wanted"), "first_id"))
    candidates, _ = split_by_key_bitmap(df, nodes, "node")
    return candidates.join(keys, expr("node = wanted AND id <=> first_id"), "left_semi")


@dataclass(frozen=True)
class _SimilarityJoin:
    width: int
    percent: int
    tile_entries: int

    def groups(
        self, texts: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, Column | None]:
        """Return the ``size`` and ``component_id`` of each ``node``, and a hot key predicate."""
        sampled_sets = workspace.keep(
            self._sets(texts, 100 - self.percent + SCREEN_MARGIN_PERCENT)
        )
        nodes = workspace.keep(
            sampled_sets.groupBy("node", "size").agg(F.min("id").alias("first_id"))
        )
        candidates = workspace.keep(self._hopeful(nodes, sampled_sets))
        sets = self._sets(_get_representative_rows(texts, candidates).drop("id"), 100)
        shared_sets = workspace.keep(
            self._shared_columns(
                workspace.keep(sets.dropDuplicates(["node"])), workspace
            )
        )
        members = workspace.keep(self._block_members(shared_sets, workspace))

        edges = workspace.keep(self._links(self._inner_tiles(members), shared_sets))
        roots = find_component_roots(edges)
        cross_tiles = workspace.keep(self._cross_tiles(members, roots, workspace))
        if not cross_tiles.isEmpty():
            roots = find_component_roots(
                roots.toDF("node", "other").union(self._links(cross_tiles, shared_sets))
            )
        return with_component_ids(nodes, roots, workspace), detect_hot_keys(
            sampled_sets, "node"
        )

    def _sets(self, texts: DataFrame, sample_percent: int) -> DataFrame:
        """Replace each text with its shingle set's ``size`` and a hash sample of its ``shingles``."""

        def compute_shingles(batch: pa.RecordBatch) -> Columns:
            sets = build_shingle_sets(batch["text"], self.width)
            is_sampled = sets.values.to_numpy() % 100 < sample_percent
            offsets = np.append(0, np.cumsum(is_sampled))[sets.offsets.to_numpy()]
            shingles = pa.ListArray.from_arrays(offsets, sets.values.filter(is_sampled))
            input_columns = {name: batch[name] for name in batch.schema.names}
            return {
                **input_columns,
                "size": pc.list_value_length(sets),
                "shingles": shingles,
            }

        passthrough_cols = texts.drop("text").columns
        return map_slices(
            texts,
            "text",
            compute_shingles,
            build_output_schema(
                texts, passthrough_cols, "size long, shingles array<long>"
            ),
        )

    def _can_reach(self, overlap: Column) -> Column:
        """Check that ``overlap`` is at least ``percent`` of the set size, as any match requires."""
        return (overlap > 0) & (100 * overlap >= self.percent * col("size"))

    def _hopeful(self, nodes: DataFrame, sampled_sets: DataFrame) -> DataFrame:
        """Prune nodes whose sample already has too many unshared shingles to reach the threshold."""
        node_hash = xxhash64("node").alias("tag")
        entries = sampled_sets.select(node_hash, explode("shingles").alias("shingle"))
        hash_ranges = entries.groupBy("shingle").agg(F.min("tag"), F.max("tag"))
        unshared_counts = (
            hash_ranges.toDF("shingle", "tag", "last")
            .filter("tag = last")
            .groupBy("tag")
            .count()
        )
        with_counts = nodes.select("*", node_hash).join(unshared_counts, "tag", "left")
        is_candidate = self._can_reach(col("size") - coalesce("count", lit(0)))
        return with_counts.filter(is_candidate).select("node", "first_id")

    def _shared_columns(self, sets: DataFrame, workspace: Workspace) -> DataFrame:
        """Keep only ``shingles`` shared with another row, sorted by ascending document frequency."""
        entries = sets.select("node", "size", explode("shingles").alias("shingle"))
        shared_counts = workspace.keep(
            entries.groupBy("shingle").count().filter("count > 1")
        )
        rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        with_counts = spread_join(entries, shared_counts, "shingle", "node")
        shared_sets = with_counts.groupBy("node", "size").agg(
            rarest_first.alias("shingles")
        )
        return shared_sets.filter(self._can_reach(F.size("shingles").cast("long")))

    def _block_members(self, shared_sets: DataFrame, workspace: Workspace) -> DataFrame:
        """Return (``block``, ``node``) pairs, with the number of ``parts`` each block needs.

        Uses prefix and positional filtering: all shingles two rows share lie at or after their
        rarest shared one, so its position bounds the size of a match. Rows within the bounds go to
        the block of that shingle's leader. Near-duplicates tend to share leaders, so each row
        belongs to few blocks.
        """
        num_shared = F.size("shingles")
        size = col("size")
        weight_bounds = (
            self.tile_entries // MAX_TILE_ROWS,
            self.tile_entries // MIN_TILE_ROWS,
        )
        max_missing = (num_shared - ceil(size * self.percent / 100)).cast("int")
        prefixes = shared_sets.select(
            "node",
            "size",
            num_shared.cast("long").alias("shared"),
            least(
                greatest(num_shared, lit(weight_bounds[0])), lit(weight_bounds[1])
            ).alias("weight"),
            posexplode(F.slice("shingles", 1, max_missing + 1)).alias(
                "place", "shingle"
            ),
        )
        max_match_size = expr(
            f"(shared - place) * {100 + self.percent} DIV {self.percent} - size"
        )
        leaders = prefixes.groupBy("shingle").agg(
            count("*").alias("holders"),
            F.min("size").alias("smallest_holder"),
            F.max(max_match_size).alias("largest_partner"),
            F.max(struct(col("shared") / size, "node"))["node"].alias("block"),
        )
        with_leaders = spread_join(
            prefixes, workspace.keep(leaders.filter("holders > 1")), "shingle", "node"
        )
        within_bounds = (col("smallest_holder") <= max_match_size) & (
            size <= col("largest_partner")
        )
        members = workspace.keep(
            with_leaders.filter(within_bounds)
            .select("block", "node", "weight")
            .distinct()
        )
        num_parts = count_buckets(F.sum("weight"), self.tile_entries).alias("parts")
        blocks = members.groupBy("block").agg(num_parts, count("*").alias("members"))
        blocks = workspace.keep(blocks.filter("members > 1").drop("members"))
        return spread_join(members, blocks, "block", "node")

    @staticmethod
    def _inner_tiles(members: DataFrame) -> DataFrame:
        """Build tiles that compare each part of a block with itself.

        A multi-part block is hash-partitioned twice, independently, and its leader is replicated to
        every part. The parts overlap, so a large near-duplicate cluster is connected in linear time.
        """
        hashed_part = array(hash_bucket("parts", "node", "deal"))
        part_ids = when(expr("node = block"), expr("sequence(0, parts - 1)")).otherwise(
            hashed_part
        )
        replicated = members.withColumn("deal", explode_buckets(least("parts", lit(2))))
        return replicated.withColumn("part", explode(part_ids)).select(
            struct("block", "deal", "part").alias("tile"),
            "node",
            col("node").alias("root"),
            lit(True).alias("is_left"),
            lit(True).alias("is_right"),
        )

    def _cross_tiles(
        self, members: DataFrame, roots: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Build tiles that compare rows outside a block's largest component with all of its rows.

        Applies to multi-part blocks. Only pairs that are already connected are skipped.
        """
        member_roots = workspace.keep(with_roots(members.filter("parts > 1"), roots))
        components = member_roots.groupBy("block", "root").agg(
            F.sum("weight").alias("weight")
        )
        remaining_weight = (F.sum("weight") - F.max("weight")).alias("strays")
        largest_root = F.max(struct("weight", "root"))["root"].alias("largest")
        disconnected_blocks = workspace.keep(
            components.groupBy("block")
            .agg(remaining_weight, largest_root)
            .filter("strays > 0")
        )
        block_rows = spread_join(member_roots, disconnected_blocks, "block", "node")
        num_left_parts = count_buckets(col("strays"), self.tile_entries)

        def assign_tiles(
            df: DataFrame, tile_row: Column, tile_col: Column, is_left: bool
        ) -> DataFrame:
            return df.select(
                "*", tile_row.alias("down"), tile_col.alias("across")
            ).select(
                struct("block", "down", "across").alias("tile"),
                "node",
                "root",
                lit(is_left).alias("is_left"),
                lit(not is_left).alias("is_right"),
            )

        remaining_rows = block_rows.filter("root != largest")
        num_right_parts = col("parts")
        left = assign_tiles(
            remaining_rows,
            hash_bucket(num_left_parts, "node"),
            explode_buckets(num_right_parts),
            True,
        )
        return left.union(
            assign_tiles(
                block_rows,
                explode_buckets(num_left_parts),
                hash_bucket(num_right_parts, "node"),
                False,
            )
        )

    def _links(self, tiles: DataFrame, shared_sets: DataFrame) -> DataFrame:
        with_shingles = tiles.join(disable_broadcast(shared_sets), "node").drop("node")
        return map_groups(
            with_shingles, ["tile"], self._multiply, "node binary, other binary"
        )

    def _multiply(self, tile: pa.Table) -> Columns:
        tile = tile.sort_by("root")
        left = tile.filter(tile["is_left"])
        right = tile.filter(tile["is_right"])
        overlaps = overlap_counts(
            *(side["shingles"].combine_chunks() for side in (left, right))
        )
        union_sizes = (
            np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()) - overlaps
        )
        root_idx = find_tile_roots(100 * overlaps >= self.percent * union_sizes)
        roots = pa.concat_tables([left, right])["root"]
        return {
            "node": roots.filter(root_idx >= 0),
            "other": roots.take(root_idx[root_idx >= 0]),
        }


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_entries: int = 2**16,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Two rows match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``, compared using integer arithmetic. There are no false negatives. A null, empty or
    blank text has no shingles and forms a singleton component. Duplicate rows and rows with a null
    id match like any others. A component with only null ids has a null ``component_id``.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    node = fingerprint(sanitize_text(text_col)).alias("node")
    doc_id = col(id_col).alias("id")
    with Workspace(docs.sparkSession) as workspace:
        texts = docs.select(node, doc_id, sanitize_text(text_col).alias("text"))
        components, is_hot_key = _SimilarityJoin(width, percent, tile_entries).groups(
            texts, workspace
        )
        components = materialize(components)
    payload = pack_other_columns(docs, ["n_shingles", "component_id"]).alias("row")
    keyed_docs = docs.select(node, doc_id, payload)
    return salted_join(
        keyed_docs, disable_broadcast(components), ["node"], "id", is_hot_key
    ).selectExpr(
        "row.*", "size AS n_shingles", "IF(size > 0, component_id, id) AS component_id"
    )


def deduplicate_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, dropping any duplicates of that row."""
    wrapped = docs.select(id_col, text_col, pack_other_columns(docs, [text_col])).toDF(
        "id", "text", "row"
    )
    representatives = cluster_by_jaccard(wrapped, width, percent, "id").filter(
        "id <=> component_id"
    )
    deduplicated = top_per_group(
        representatives, ["id", fingerprint("text")], [to_json("row")], 1, "copy"
    )
    return deduplicated.select("row.*", col("text").alias(text_col)).select(
        *quoted_column_names(docs)
    )

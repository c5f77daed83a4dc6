"""Geospatial proximity search using equi-joins on the cells of a 3D Cartesian grid.

All functions expect positions in a ``site`` column, as created by :func:`stratiform.functions.geo.site`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratiform.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km
from stratiform.operators.joins import join_skewed_aggregate
from stratiform.operators.mapping import with_pushdown_barrier
from stratiform.operators.ranking import top_n_per_group
from stratiform.sources.storage import materialize

_AXES = ("x", "y", "z")

# Halving a 50 km cell this many times gives a 1.5 m cell, roughly the precision of a stored position.
_FINEST_LEVEL = 15

# Maximum number of sites in a block before it is split into eight child blocks, as in an octree.
_MAX_GRID_LEVEL = 16

# Prevents floating-point rounding from excluding a site that lies exactly on the radius.
_TOLERANCE_KM = 1e-6


def _arc_to_chord_km(arc_km: float) -> float:
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def _explode_neighbour_cells(cells_df: DataFrame, max_offset: int) -> DataFrame:
    """Explode each row into one row per cell within ``max_offset`` of its ``x``, ``y`` and ``z``."""
    for axis in _AXES:
        cells_df = cells_df.withColumn(
            axis,
            F.explode(F.sequence(F.col(axis) - max_offset, F.col(axis) + max_offset)),
        )
    return cells_df


def _bounding_box() -> Column:
    """Aggregate a group's sites into a bounding box with ``low`` and ``high`` bounds on each axis."""
    coords = cartesian_km(F.col("site"))
    bounds = [
        F.struct(
            F.min(coords[axis]).alias("low"), F.max(coords[axis]).alias("high")
        ).alias(axis)
        for axis in _AXES
    ]
    return F.struct(*bounds)


def _get_axis_ranges(box: Column) -> dict[str, tuple[Column, Column]]:
    return {axis: (box[axis]["low"], box[axis]["high"]) for axis in _AXES}


def nearest_neighbours(
    points_df: DataFrame, id_col: str, k: int, radius_km: float
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point within the radius, breaking ties by lowest ``id_col``.

    Returns ``id_col``, ``place`` (1-based rank), ``neighbour`` and ``distance_km``. The result is exact, and
    dense areas do not make the search quadratic. Points at the same site share one search, and the search
    range adapts to density: cell edges halve at each level, and if a site's own cell contains enough other
    points, its nearest neighbours lie in the 27 surrounding cells one level up.
    """

    def with_cell_indices(df: DataFrame) -> DataFrame:
        edge_km = (radius_km + _TOLERANCE_KM) / F.pow(F.lit(2), "level")
        return df.withColumns(
            {
                axis: F.floor(coord / edge_km)
                for axis, coord in cartesian_km(F.col("site")).items()
            }
        )

    cell_keys = ["level", *_AXES]
    # Among points at the same site, only the first k + 1 by id can be a nearest neighbour.
    eligible_df = top_n_per_group(
        points_df.select(id_col, "site"), ["site"], [id_col], k + 1, "_rank"
    ).drop("_rank")
    targets_df = with_cell_indices(
        eligible_df.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(_FINEST_LEVEL)))
        )
    )
    dense_cells_df = targets_df.groupBy(*cell_keys).count().filter(F.col("count") > k)
    finest_dense_level = F.max(F.when(F.col("count").isNotNull(), F.col("level")))
    search_levels_df = (
        join_skewed_aggregate(targets_df, dense_cells_df, cell_keys, "left")
        .groupBy("site")
        .agg(F.greatest(finest_dense_level - 1, F.lit(0)).alias("level"))
    )
    candidates_df = (
        _explode_neighbour_cells(with_cell_indices(search_levels_df), 1)
        .join(
            targets_df.withColumnsRenamed({id_col: "neighbour", "site": "other_site"}),
            cell_keys,
        )
        .select(
            "site",
            "neighbour",
            distance_km(F.col("site"), F.col("other_site")).alias("distance_km"),
        )
        .filter(F.col("distance_km") <= radius_km)
    )
    closest_df = (
        top_n_per_group(
            candidates_df, ["site"], ["distance_km", "neighbour"], k + 1, "_rank"
        )
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_km", "neighbour"))).alias(
                "closest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("closest", lambda entry: entry["neighbour"] != F.col(id_col)), 1, k
    )
    return (
        join_skewed_aggregate(points_df, closest_df, ["site"])
        .select(id_col, F.posexplode(neighbours).alias("position", "entry"))
        .select(
            id_col,
            (F.col("position") + 1).alias("place"),
            "entry.neighbour",
            "entry.distance_km",
        )
    )


@dataclass(frozen=True)
class Neighbourhoods:
    """The sites within a radius of each site, including itself, stored without a row per pair.

    ``sites`` maps each site to a ``neighbourhood`` id, shared by all sites with the same neighbourhood.
    ``blocks`` lists the disjoint blocks of each neighbourhood, and ``members`` lists the sites in each ``block``.
    """

    sites: DataFrame
    blocks: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class NeighbourGrid:
    """A spatial grid sized so that any two sites in the same cell are within ``radius_km`` of each other.

    Sites in the same cell need no distance check, regardless of how dense the cell is.
    """

    radius_km: float

    @property
    def cell_count(self) -> int:
        """The total number of cells. Cell ids range from 0 to ``cell_count - 1``."""
        return self._cells_per_axis**3

    def cell(self, site: Column) -> Column:
        """Return the id of the cell that contains ``site``."""
        return self._number(
            {axis: self._step(coord) for axis, coord in cartesian_km(site).items()}
        )

    def cells_in_reach(self, sites_df: DataFrame) -> DataFrame:
        """Pair each occupied ``cell`` with every occupied ``near_cell`` that may contain a neighbour.

        Each cell has at most 125 pairs, including one with itself.
        """
        indices = [
            self._step(coord).alias(axis)
            for axis, coord in cartesian_km(F.col("site")).items()
        ]
        cells_df = sites_df.groupBy(*indices).agg(_bounding_box().alias("box"))
        cells_df = cells_df.withColumn(
            "cell", self._number({axis: F.col(axis) for axis in _AXES})
        )
        near_cells_df = cells_df.withColumnsRenamed(
            {"cell": "near_cell", "box": "near_box"}
        )
        return (
            _explode_neighbour_cells(cells_df, 2)
            .join(near_cells_df, list(_AXES))
            .filter(
                self._within_radius(_get_axis_ranges(F.col("box")), F.col("near_box"))
            )
            .select("cell", "near_cell")
        )

    def neighbourhoods(
        self,
        sites_df: DataFrame,
        cell_pairs_df: DataFrame,
        centres: DataFrame | None = None,
    ) -> Neighbourhoods:
        """Compute the exact neighbourhood of every site, or only of ``centres``, from their :meth:`cells_in_reach`.

        Blocks fully inside a site's radius are included as a whole. Only blocks that cross the boundary are expanded,
        level by level, down to single sites. In dense areas the cost scales with the circle's perimeter, not its area.
        """
        sites_df = sites_df.select("site").distinct()
        members_df = materialize(self._blocks_of(sites_df), "blocks")
        site, box = F.col("site"), F.col("box")
        children_df = members_df.select(
            "parent",
            F.col("block").alias("part"),
            box,
            F.when(box.isNull(), site).alias("lone"),
        )
        children_df = children_df.distinct()
        # True if the block is fully inside the radius, false if it crosses the boundary, null if it is outside.
        is_contained = (
            F.when(F.col("whole"), True)
            .when(box.isNull(), F.when(self.are_neighbours(site, F.col("lone")), True))
            .when(self.may_reach(site, box), self._encloses(site, box))
        )

        centres = sites_df if centres is None else centres.select("site").distinct()
        cover_df = centres.withColumn("cell", self.cell(site)).join(
            cell_pairs_df, "cell"
        )
        cover_df = cover_df.select(
            site,
            F.col("near_cell").cast("string").alias("block"),
            F.lit(False).alias("whole"),
        )
        for _ in range(1 + (members_df.agg(F.max("level")).first()[0] or 0)):
            expanded_df = cover_df.join(
                children_df,
                (F.col("block") == F.col("parent")) & ~F.col("whole"),
                "left",
            )
            classified_df = expanded_df.select(
                site,
                F.coalesce("part", "block").alias("block"),
                is_contained.alias("whole"),
            )
            cover_df = with_pushdown_barrier(classified_df).filter(
                F.col("whole").isNotNull()
            )
        # Order-independent 128-bit hash of each site's set of blocks.
        hashes = [
            F.bit_xor(F.xxhash64(F.lit(seed), "block")).over(Window.partitionBy(site))
            for seed in (1, 2)
        ]
        cover_df = materialize(
            cover_df.select(site, "block", F.array(*hashes).alias("neighbourhood")),
            "cover",
        )
        return Neighbourhoods(
            sites=cover_df.select(site, "neighbourhood").distinct(),
            blocks=cover_df.select("neighbourhood", "block").distinct(),
            members=join_skewed_aggregate(
                members_df.select(site, "block"),
                cover_df.select("block").distinct(),
                ["block"],
            ),
        )

    def touching(self, members_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
        """Filter ``pairs_df`` to the ``source`` and ``target`` groups that have at least one pair of neighbouring sites.

        ``members_df`` lists each ``site`` of each ``group``; a group must lie within one cell. Both groups are expanded
        block by block. Block pairs whose bounding boxes are too far apart are pruned, and the search for a group pair
        stops at the first neighbouring sites, so only the facing edges of two dense groups are compared.
        """
        blocks_df = members_df.join(
            self._blocks_of(members_df.select("site").distinct()), "site"
        )
        parent = F.when(F.col("level") > 0, F.col("parent")).otherwise("")
        node = F.struct(
            "block",
            _bounding_box().alias("box"),
            F.min("site").alias("site"),
            (F.count("*") > 1).alias("is_open"),
        )
        nodes_df = (
            blocks_df.groupBy("group", parent.alias("above"), "block")
            .agg(node.alias("part"))
            .drop("block")
        )
        nodes_df = materialize(nodes_df, "parts")

        def expand_blocks(df: DataFrame, group_col: str, node_col: str) -> DataFrame:
            conditions = [
                F.col(group_col) == F.col("group"),
                F.col(f"{node_col}.block") == F.col("above"),
            ]
            expanded_df = df.join(nodes_df, conditions, "left")
            expanded_df = expanded_df.filter(
                F.col("part").isNotNull() | ~F.col(f"{node_col}.is_open")
            )
            return expanded_df.withColumn(
                node_col, F.coalesce("part", node_col)
            ).select(*df.columns)

        root_node = F.struct(F.lit(""), F.lit(None), F.lit(None), F.lit(True)).cast(
            nodes_df.schema["part"].dataType
        )
        source_node = F.col("here")
        target_node = F.col("there")
        pending_df = pairs_df.select(
            "source", "target", root_node.alias("here"), root_node.alias("there")
        )
        matched_dfs = []
        while not matched_dfs or not pending_df.isEmpty():
            near_df = expand_blocks(
                expand_blocks(pending_df, "source", "here"), "target", "there"
            )
            near_df = near_df.filter(
                self._within_radius(
                    _get_axis_ranges(source_node["box"]), target_node["box"]
                )
            )
            near_df = near_df.withColumn(
                "touch", self.are_neighbours(source_node["site"], target_node["site"])
            )
            near_df = materialize(
                near_df.filter(
                    F.col("touch") | source_node["is_open"] | target_node["is_open"]
                ),
                "near-blocks",
            )
            matched_dfs.append(
                near_df.filter("touch").select("source", "target").distinct()
            )
            pending_df = (
                near_df.filter(~F.col("touch"))
                .drop("touch")
                .join(matched_dfs[-1], ["source", "target"], "left_anti")
            )
        return reduce(DataFrame.union, matched_dfs)

    def may_reach(self, site: Column, box: Column) -> Column:
        """Return false if no site inside the bounding box can be a neighbour of ``site``."""
        return self._within_radius(
            {axis: (coord, coord) for axis, coord in cartesian_km(site).items()}, box
        )

    def are_neighbours(self, site: Column, other_site: Column) -> Column:
        """Return whether two sites are within the radius of each other."""
        return distance_km(site, other_site) <= self.radius_km

    @property
    def _edge_km(self) -> float:
        return (_arc_to_chord_km(self.radius_km) - _TOLERANCE_KM) / math.sqrt(3)

    @property
    def _cells_per_axis(self) -> int:
        return int(2 * EARTH_RADIUS_KM / self._edge_km) + 1

    def _step(self, coord_km: Column) -> Column:
        return F.floor((coord_km + EARTH_RADIUS_KM) / self._edge_km)

    def _number(self, indices: dict[str, Column]) -> Column:
        return (
            indices["x"] * self._cells_per_axis + indices["y"]
        ) * self._cells_per_axis + indices["z"]

    def _blocks_of(self, sites_df: DataFrame) -> DataFrame:
        """Return each site's octree path: the dense blocks containing it, with their ``box``, then a single-site leaf."""
        site, level = F.col("site"), F.col("level")

        def block_id_at(depth: Column) -> Column:
            edge_km = self._edge_km / F.pow(F.lit(2), depth)
            indices = [
                F.floor((coord + EARTH_RADIUS_KM) / edge_km)
                for coord in cartesian_km(site).values()
            ]
            return F.concat_ws("/", depth, *indices)

        parent_id = F.when(level == 0, self.cell(site).cast("string")).otherwise(
            block_id_at(level - 1)
        )
        site_blocks_df = sites_df.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(_FINEST_LEVEL)))
        )
        site_blocks_df = site_blocks_df.withColumns(
            {"block": block_id_at(level), "parent": parent_id}
        )
        dense_blocks_df = (
            site_blocks_df.filter(level < _FINEST_LEVEL)
            .groupBy("block")
            .agg(_bounding_box().alias("box"), F.count("*").alias("sites"))
            .filter(F.col("sites") > _MAX_GRID_LEVEL)
        )
        block_id = F.when(F.col("box").isNull(), site.cast("string")).otherwise(
            F.col("block")
        )
        return (
            join_skewed_aggregate(site_blocks_df, dense_blocks_df, ["block"], "left")
            .withColumn("crowded_levels", F.count("box").over(Window.partitionBy(site)))
            .filter(level <= F.col("crowded_levels"))
            .select(site, level, "parent", block_id.alias("block"), "box")
        )

    def _encloses(self, site: Column, box: Column) -> Column:
        coords = cartesian_km(site)
        max_offsets = [
            F.greatest(
                coords[axis] - box[axis]["low"], box[axis]["high"] - coords[axis]
            )
            for axis in _AXES
        ]
        return (
            sum(F.pow(offset, 2) for offset in max_offsets)
            <= (_arc_to_chord_km(self.radius_km) - _TOLERANCE_KM) ** 2
        )

    def _within_radius(
        self, axis_ranges: dict[str, tuple[Column, Column]], box: Column
    ) -> Column:
        gaps = [
            F.greatest(box[axis]["low"] - high, low - box[axis]["high"], F.lit(0.0))
            for axis, (low, high) in axis_ranges.items()
        ]
        return (
            sum(F.pow(gap, 2) for gap in gaps)
            <= (_arc_to_chord_km(self.radius_km) + _TOLERANCE_KM) ** 2
        )

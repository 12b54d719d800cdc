"""Grid-based radius and nearest-neighbour searches that avoid enumerating all pairs.

Rows are located by ``lat`` and ``lon``, and a *site* is a distinct coordinate pair. The sites
within the radius of each site are partitioned exactly into *patches*. In sparse areas each patch
is a single site. A dense grid cell entirely within the radius is one patch regardless of its site
count, and a dense cell on the boundary is subdivided until containment is resolved. Callers
pre-aggregate per patch, so the cost is linear for clusters narrower than the radius. In wider
clusters each site is also compared with the sites along its search boundary, whose number grows
with the square root of the density.

When only connectivity or the k nearest neighbours are needed, ``links`` and ``nearest`` have a
per-site cost that is independent of density.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from hourlake.functions import geo
from hourlake.operators.joins import join_aggregate
from hourlake.operators.versions import top_n_per_key
from hourlake.session import checkpoint, stored

SITE = ["lat", "lon"]
PATCH = "patch"

# Cells with more sites than this are dense. In sparse cells, distances are computed per site.
CROWD = 64

# Maximum rows per proximity group, so that membership fits in the bits of a long.
TEAM_SEATS = 63

# Rounding margin for treating a whole cell as within the radius. Smaller cells are not subdivided.
_TOLERANCE_KM = 1e-6


@dataclass(frozen=True)
class Neighbourhoods:
    """Spatial index for radius queries.

    ``reach`` maps each site to the patches within its radius, and ``shared`` maps each site to the
    multi-site patches that contain it.
    """

    reach: DataFrame
    shared: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, radius_km: float) -> "Neighbourhoods":
        """Build the index for the sites in ``rows``, whose coordinates must be valid."""
        cell_size = 2 * (radius_km + _TOLERANCE_KM)
        chord = geo.chord_km(radius_km)
        sites = checkpoint(_with_position(rows.select(*SITE).distinct()))
        probes = sites.withColumn(
            "cell", explode(geo.get_neighbouring_cells(cell_size))
        )
        reach_dfs, shared_dfs = [], []
        while True:
            sites = sites.withColumn("cell", geo.cell(cell_size))
            dense_cells = checkpoint(_find_dense_cells(sites))
            if cell_size < _TOLERANCE_KM or dense_cells.isEmpty():
                reach_dfs.append(_find_sites_within_radius(probes, sites, radius_km))
                break
            reach_dfs.append(
                _find_sites_within_radius(
                    probes, sites.join(dense_cells, "cell", "left_anti"), radius_km
                )
            )
            sites = checkpoint(sites.join(dense_cells, "cell", "left_semi"))
            overlapping = probes.join(dense_cells, "cell").where(
                _distance_to_box(nearest=True) <= chord + _TOLERANCE_KM
            )
            # Limit the patch diagonal to the radius so that all of its sites are mutual neighbours.
            is_contained = (
                greatest(_distance_to_box(nearest=False), "diagonal")
                <= chord - _TOLERANCE_KM
            )
            cell_patch = _build_patch(
                cell_size, *(col("cell")[axis] for axis in geo.AXES)
            )
            reach_dfs.append(overlapping.where(is_contained).select(*SITE, cell_patch))
            shared_dfs.append(sites.select(*SITE, cell_patch))

            cell_size /= 2
            child_cells = sites.select(
                "cell", geo.cell(cell_size).alias("part")
            ).distinct()
            subdivided = overlapping.where(~is_contained).join(child_cells, "cell")
            probes = checkpoint(
                subdivided.select(*SITE, *geo.AXES, col("part").alias("cell"))
            )
            if probes.isEmpty():
                break
        reach = checkpoint(reduce(DataFrame.union, reach_dfs))
        if not shared_dfs:
            return cls(reach, None)
        members = reduce(DataFrame.union, shared_dfs)
        used_patches = reach.select(PATCH).distinct()
        return cls(
            reach, checkpoint(join_aggregate(members, used_patches, [PATCH], "inner"))
        )

    def merge_alike(self, rows: DataFrame) -> DataFrame:
        """Map rows with identical neighbourhoods to one representative site to avoid repeated work."""
        if self.shared is None:
            return rows
        patches_by_site = self.reach.groupBy(*SITE).agg(
            sort_array(collect_list(PATCH)).alias("disc")
        )
        representatives = patches_by_site.groupBy("disc").agg(
            F.min(struct(*SITE)).alias("centre")
        )
        site_mapping = checkpoint(
            join_aggregate(patches_by_site, representatives, ["disc"]).drop("disc")
        )
        return rows.join(site_mapping, SITE).select(
            *rows.drop(*SITE).columns, "centre.*"
        )

    def in_patches(self, rows: DataFrame) -> DataFrame:
        """Return each row once for every patch that contains it."""
        single_site_rows = rows.select("*", _single_site_patch(*SITE))
        return (
            single_site_rows
            if self.shared is None
            else single_site_rows.unionByName(rows.join(self.shared, SITE))
        )

    def gather(
        self, rows: DataFrame, by: Sequence[str], *agg_exprs: Column
    ) -> DataFrame:
        """Aggregate ``rows`` by patch and the ``by`` columns."""
        return self.in_patches(rows).groupBy(PATCH, *by).agg(*agg_exprs)

    def around(
        self, rows: DataFrame, patch_aggregates: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Join each row on ``by`` to the patch aggregates within its radius, including its own."""
        return join_aggregate(
            rows.join(self.reach, SITE), patch_aggregates, [PATCH, *by], "inner"
        ).drop(PATCH)


def assign_proximity_groups(rows: DataFrame, radius_km: float) -> DataFrame:
    """Assign each of the distinct ``rows`` a proximity group (``team``) and member index (``seat``).

    Members of a group have overlapping neighbourhoods, so neighbour data can be shuffled once per
    group rather than once per member.
    """
    cell = xxhash64(geo.cell(4 * max(radius_km, _TOLERANCE_KM)))
    row_index = (
        row_number().over(Window.partitionBy("cell").orderBy(*SITE, *rows.columns)) - 1
    )
    indexed_rows = (
        _with_position(rows).withColumn("cell", cell).withColumn("number", row_index)
    )
    group_id = concat_ws("/", "cell", floor(col("number") / TEAM_SEATS)).alias("team")
    member_index = (col("number") % TEAM_SEATS).alias("seat")
    return stored(indexed_rows.select(*rows.columns, group_id, member_index))


def member_bitmask() -> Column:
    """Aggregate a proximity group's member indexes (``seat``) into a bitmask named ``seats``."""
    return bit_or(expr("shiftleft(1L, seat)")).alias("seats")


def links(
    rows: DataFrame, node: str, radius_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connectivity as all pairs within the radius.

    Only rows with equal ``by`` values are connected. Cells are small enough that all rows in one
    are neighbours, so each row is linked to its cell's leader, and two cells need just one edge if
    any of their sites are within the radius. Comparing one site from each usually suffices.
    Otherwise the cells are subdivided until one of the pair is small enough for pairwise distance
    checks. Each edge also includes the ``by`` columns and a nearby site.
    """
    chord = geo.chord_km(radius_km)
    cell_size = (chord - _TOLERANCE_KM) / 3**0.5
    rows_with_cell = _with_position(rows.select(node, *SITE, *by)).withColumn(
        "cell", geo.cell(cell_size)
    )
    leaders = rows_with_cell.groupBy("cell", *by).agg(F.min(node).alias("leader"))
    members = stored(
        join_aggregate(rows_with_cell, leaders, ["cell", *by]).drop("cell")
    )
    edges = [members.select(col(node).alias("a"), col("leader").alias("b"), *SITE, *by)]

    def build_cell_key(size: float) -> Column:
        return struct("leader", geo.cell(size).alias("cell"))

    def build_bounding_boxes(size: float, name: str) -> DataFrame:
        lower_bounds = (F.min(axis).alias(f"min_{axis}") for axis in geo.AXES)
        upper_bounds = (F.max(axis).alias(f"max_{axis}") for axis in geo.AXES)
        site = F.min(struct(*SITE)).alias("site")
        box = struct("key", F.count("*").alias("n"), site, *lower_bounds, *upper_bounds)
        cells = members.withColumns(
            {"key": build_cell_key(size), f"{name}_parent": build_cell_key(2 * size)}
        )
        return (
            cells.groupBy("key", f"{name}_parent", *by).agg(box.alias(name)).drop("key")
        )

    def build_boxes_with_position(name: str) -> DataFrame:
        return _with_position(
            build_bounding_boxes(cell_size, name).select(name, f"{name}.site.*", *by)
        )

    # Sites in two linkable cells are at most three radii apart.
    search_cell_size = 6 * radius_km
    pairs = (
        build_boxes_with_position("one")
        .select(
            "one",
            *by,
            explode(geo.get_neighbouring_cells(search_cell_size)).alias("area"),
        )
        .join(
            build_boxes_with_position("two").select(
                "two", *by, geo.cell(search_cell_size).alias("area")
            ),
            ["area", *by],
        )
        .where(col("one.key.leader") < col("two.key.leader"))
    )
    endpoints = {"a": col("one.key.leader"), "b": col("two.key.leader")}
    site_distance_km = geo.distance_km(
        *(col(f"{box}.site.{coord}") for box in ("one", "two") for coord in SITE)
    )
    while True:
        pairs = pairs.select("one", "two", *by).where(
            _min_box_distance() <= chord + _TOLERANCE_KM
        )
        pairs = stored(pairs.withColumns(endpoints))
        representative_edges = pairs.where(site_distance_km <= radius_km).select(
            "a", "b", "one.site.*", *by
        )
        unresolved_pairs = pairs.join(representative_edges, ["a", "b"], "left_anti")
        is_small = (least("one.n", "two.n") <= CROWD) | lit(cell_size < _TOLERANCE_KM)
        sites = members.select(build_cell_key(cell_size).alias("key"), *SITE).distinct()
        pairwise_matches = (
            unresolved_pairs.where(is_small & (col("one.n") + col("two.n") > 2))
            .join(sites, col("one.key") == col("key"))
            .join(
                sites.toDF("other", "other_lat", "other_lon"),
                col("two.key") == col("other"),
            )
            .where(_distance_to_other_km() <= radius_km)
        )
        edges.append(
            representative_edges.union(
                pairwise_matches.select(*representative_edges.columns)
            ).dropDuplicates(["a", "b"])
        )
        dense_pairs = unresolved_pairs.where(~is_small).select(
            *by, "one.key", col("two.key").alias("other")
        )
        if dense_pairs.isEmpty():
            return reduce(DataFrame.union, edges).where(col("a") != col("b"))
        cell_size /= 2
        pairs = dense_pairs.join(
            build_bounding_boxes(cell_size, "one").drop(*by),
            col("key") == col("one_parent"),
        )
        pairs = pairs.join(
            build_bounding_boxes(cell_size, "two").drop(*by),
            col("other") == col("two_parent"),
        )


def _min_box_distance() -> Column:
    """Return the minimum Euclidean distance between the bounding boxes ``one`` and ``two``."""

    def axis_gap(first: str, second: str, axis: str) -> Column:
        return col(f"{first}.min_{axis}") - col(f"{second}.max_{axis}")

    gaps = (
        (axis_gap("one", "two", axis), axis_gap("two", "one", axis))
        for axis in geo.AXES
    )
    return _euclidean_norm([greatest(*gap, lit(0.0)) for gap in gaps])


def _with_position(rows: DataFrame) -> DataFrame:
    return rows.withColumns(geo.position(col("lat"), col("lon")))


def _build_patch(cell_size: float, *place: Column) -> Column:
    coordinates = (
        value.cast("double").alias(axis) for axis, value in zip(geo.AXES, place)
    )
    return struct(lit(cell_size).alias("edge"), *coordinates).alias(PATCH)


def _single_site_patch(lat: str, lon: str) -> Column:
    return _build_patch(0.0, col(lat), col(lon), lit(0))


def _other_site_columns(*extra_columns: Column | str) -> list[Column | str]:
    return [
        col("lat").alias("other_lat"),
        col("lon").alias("other_lon"),
        *extra_columns,
    ]


def _distance_to_other_km() -> Column:
    return geo.distance_km(*map(col, ("lat", "lon", "other_lat", "other_lon")))


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(sum(component * component for component in components))


def _find_dense_cells(sites: DataFrame) -> DataFrame:
    """Return the dense cells, each with the bounding box of its sites."""
    lower_bounds = (F.min(axis).alias(f"low_{axis}") for axis in geo.AXES)
    upper_bounds = (F.max(axis).alias(f"high_{axis}") for axis in geo.AXES)
    diagonal = _euclidean_norm([F.max(axis) - F.min(axis) for axis in geo.AXES]).alias(
        "diagonal"
    )
    boxes = sites.groupBy("cell").agg(
        F.count("*").alias("n"), *lower_bounds, *upper_bounds, diagonal
    )
    return boxes.where(col("n") > CROWD)


def _distance_to_box(nearest: bool) -> Column:
    """Return the Euclidean distance from a row to a bounding box's nearest or farthest point."""
    offsets = []
    for axis in geo.AXES:
        below = col(f"low_{axis}") - col(axis)
        above = col(axis) - col(f"high_{axis}")
        offsets.append(
            greatest(below, above, lit(0.0)) if nearest else least(below, above)
        )
    return _euclidean_norm(offsets)


def _find_sites_within_radius(
    probes: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    pairs = probes.join(sites.select(*_other_site_columns("cell")), "cell")
    pairs_in_radius = pairs.where(_distance_to_other_km() <= radius_km)
    return pairs_in_radius.select(*SITE, _single_site_patch("other_lat", "other_lon"))


def nearest(rows: DataFrame, node: str, count: int, radius_km: float) -> DataFrame:
    """Return each row's ``count`` nearest neighbours within the radius.

    Neighbours are ranked by distance in whole metres, then by id. The search radius adapts per
    site: once a small cell containing the site has enough rows, its nearest neighbours lie within
    that cell's diagonal, so the work per site does not grow with density. Among rows at the same
    site, only those with the lowest ids are candidates.
    """
    required_count = count + 1
    eligible = top_n_per_key(
        rows.select(node, *SITE), SITE, [col(node)], required_count
    )
    eligible = checkpoint(_with_position(eligible))

    # Level 0 searches the full radius, and each subsequent level halves it, down to a few metres.
    levels = list(range(max(1, int(radius_km * 500).bit_length())))
    search_km = (radius_km + _TOLERANCE_KM) / F.pow(lit(2), "level")
    rows_by_level = eligible.withColumn("level", explode(lit(levels)))
    # Leave a one-metre margin, because a slightly longer distance can still tie after rounding.
    rows_with_cell = rows_by_level.withColumn(
        "cell", geo.cell((search_km - 0.001) / 3**0.5)
    )
    qualifying_cells = (
        rows_with_cell.groupBy("level", "cell")
        .count()
        .where(col("count") >= required_count)
    )
    probes = (
        join_aggregate(
            rows_with_cell.where(col("place") == 1), qualifying_cells, ["level", "cell"]
        )
        .groupBy(*SITE, *geo.AXES)
        .agg(
            F.max(when(col("count").isNotNull(), col("level")).otherwise(0)).alias(
                "level"
            )
        )
        .withColumn("cell", explode(geo.get_neighbouring_cells(2 * search_km)))
    )
    candidates = rows_by_level.withColumn("cell", geo.cell(2 * search_km)).select(
        *_other_site_columns(col(node).alias("neighbour_id"), "level", "cell")
    )
    distance_m = F.round(_distance_to_other_km() * 1000).cast("long")
    distances = (
        probes.join(candidates, ["level", "cell"])
        .where(_distance_to_other_km() <= radius_km)
        .select(*SITE, "neighbour_id", distance_m.alias("distance_m"))
    )
    sort_columns = [col("distance_m"), col("neighbour_id")]
    nearest_by_site = (
        top_n_per_key(distances, SITE, sort_columns, required_count)
        .groupBy(*SITE)
        .agg(sort_array(collect_list(struct(*sort_columns))).alias("shortlist"))
    )
    neighbours = F.filter(
        "shortlist", lambda candidate: candidate["neighbour_id"] != col(node)
    )
    return (
        join_aggregate(rows, nearest_by_site, SITE, "inner")
        .select(node, posexplode(F.slice(neighbours, 1, count)))
        .select(
            node, (col("pos") + 1).alias("place"), "col.neighbour_id", "col.distance_m"
        )
    )

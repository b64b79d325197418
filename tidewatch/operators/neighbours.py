"""Spatial outlier detection: compare each weather station with the median of its neighbours.

Positions are points on the unit sphere, joined on a 3D grid that has no discontinuity at the poles
or the antimeridian. To avoid a pairwise join, stations within a few kilometres are grouped into a
grid cell (``patch``). Among the neighbours shared by a whole cell, the highest and lowest
temperatures cancel out of every member's median, so only their count is kept. Even in dense areas,
each station is then compared with just a few central values and the stations near the boundary of
its search radius. Dense cells are subdivided, which narrows that boundary region.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    cbrt,
    col,
    cos,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    radians,
    row_number,
    sin,
    sqrt,
    struct,
    when,
)

from tidewatch.functions.millis import EVENT_ORDER, HOUR_MS
from tidewatch.functions.values import finite
from tidewatch.operators.lookups import look_up
from tidewatch.operators.weather import filter_valid_reports
from tidewatch.operators.windows import WINDOW, group_by_window
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.storage import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
_GRID_CELL_KEYS = (WINDOW, "patch")
_GRID_CELLS_PER_RADIUS = 8


def compare_with_neighbours(
    reports: DataFrame, radius_km: float = 25.0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each station's hourly mean temperature with the median of its neighbours.

    Stations with fewer than two neighbours are omitted.
    """
    search_radius = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    position = col("position")
    stations = materialize(
        _assign_grid_cells(
            _aggregate_station_hours(reports), search_radius / _GRID_CELLS_PER_RADIUS
        )
    )
    candidates = look_up(
        stations, _find_median_candidates(stations, search_radius), _GRID_CELL_KEYS
    ).filter(
        col("is_shared")
        | (_euclidean_distance(position, col("source")) <= search_radius)
    )

    temperature = col("mean_temperature")
    neighbour_count = col("neighbour_count")
    low = col("low")
    middle = col("middle")
    high = col("high")
    # The middle values include the station itself. Excluding it shifts higher values down one rank.
    lower = when(temperature > low, low).otherwise(middle)
    upper = (
        when(neighbour_count % 2 == 1, lower)
        .when(temperature > middle, middle)
        .otherwise(high)
    )
    median = (lower + upper) / 2
    return (
        _select_middle_values(candidates)
        .filter(neighbour_count >= 2)
        .select(
            "station_id",
            WINDOW,
            temperature,
            neighbour_count,
            median.alias("neighbour_temperature"),
            F.abs(temperature - median).alias("deviation"),
            (F.abs(temperature - median) > rules.weather_deviation).alias("is_suspect"),
        )
    )


def _aggregate_station_hours(reports: DataFrame) -> DataFrame:
    """Compute each station's mean temperature and latest position per hour."""
    has_valid_geo = col("geo.latitude").between(-90, 90) & col("geo.longitude").between(
        -180, 180
    )
    valid_reports = filter_valid_reports(reports).filter(
        finite("temperature") & has_valid_geo
    )
    hourly_stats = group_by_window(valid_reports, ["station_id"], HOUR_MS).agg(
        avg("temperature").alias("mean_temperature"),
        max_by("geo", struct(*EVENT_ORDER)).alias("geo"),
    )
    latitude = radians("geo.latitude")
    longitude = radians("geo.longitude")
    position = struct(
        (cos(latitude) * cos(longitude)).alias("x"),
        (cos(latitude) * sin(longitude)).alias("y"),
        sin(latitude).alias("z"),
    )
    return hourly_stats.withColumn("position", position).drop("geo")


def _assign_grid_cells(stations: DataFrame, width: float) -> DataFrame:
    """Add ``patch``: a grid cell of side ``width``, subdivided according to its station count.

    Each cell scans all stations within its search radius, and each member scans the cell's boundary
    stations. Dividing the side by the cube root of the station count minimises the combined cost.
    """

    def get_cell_id(size: Column | float) -> Column:
        return struct(
            *(_cell(col("position")[axis], size).alias(axis) for axis in _AXES)
        )

    gridded = stations.withColumn("patch", get_cell_id(width))
    divisions = gridded.groupBy(*_GRID_CELL_KEYS).agg(
        F.round(cbrt(count("*"))).alias("division")
    )
    subcell = struct("patch", get_cell_id(width / col("division")).alias("part"))
    return (
        look_up(gridded, divisions, _GRID_CELL_KEYS)
        .withColumn("patch", subcell)
        .drop("division")
    )


def _find_median_candidates(stations: DataFrame, search_radius: float) -> DataFrame:
    """Return, for each grid cell, the temperatures that can determine a member's median.

    ``is_shared`` marks stations within ``search_radius`` of the entire cell. ``cancelled`` is the
    number of shared stations trimmed from each end of the sorted temperatures.
    """
    position = col("position")
    source = col("source")
    bbox_min, bbox_max = (
        struct(*(agg(position[a]).alias(a) for a in _AXES)) for agg in (F.min, F.max)
    )
    cells = stations.groupBy(*_GRID_CELL_KEYS).agg(
        struct(*(((bbox_min[a] + bbox_max[a]) / 2).alias(a) for a in _AXES)).alias(
            "centre"
        ),
        (_euclidean_distance(bbox_min, bbox_max) / 2).alias("radius"),
    )
    # Join buckets are twice as wide as the maximum distance, so a station's range spans two per axis.
    max_distance = search_radius * (1 + 1 / _GRID_CELLS_PER_RADIUS)
    bucket_cols = {f"cube_{axis}": axis for axis in _AXES}
    sources = stations.select(WINDOW, position, "mean_temperature").toDF(
        WINDOW, "source", "value"
    )
    for name, axis in bucket_cols.items():
        cells = cells.withColumn(name, _cell(col("centre")[axis], 2 * max_distance))
        first_bucket = _cell(source[axis] - max_distance, 2 * max_distance)
        sources = sources.withColumn(
            name, explode(array(first_bucket, first_bucket + 1))
        )

    distance = _euclidean_distance(col("centre"), source)
    is_shared = col("is_shared")
    in_range = cells.join(sources, [WINDOW, *bucket_cols]).filter(
        distance - col("radius") <= search_radius
    )
    rank_window = Window.partitionBy(*_GRID_CELL_KEYS).orderBy(
        is_shared.desc(), "value"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = in_range.withColumn(
        "is_shared", distance + col("radius") <= search_radius
    ).withColumns(
        {
            "rank": row_number().over(rank_window),
            "shared": count_if(is_shared).over(full_window),
            "on_rim": count_if(~is_shared).over(full_window),
        }
    )
    # Each boundary station can shift a member's median by half a rank.
    trim_count = greatest(floor((col("shared") - col("on_rim")) / 2) - 1, lit(0))
    is_central = col("rank").between(trim_count + 1, col("shared") - trim_count)
    return ranked.filter(~is_shared | is_central).select(
        *_GRID_CELL_KEYS, source, "value", is_shared, trim_count.alias("cancelled")
    )


def _select_middle_values(candidates: DataFrame) -> DataFrame:
    """Return the neighbour count and the three values around the median per station and hour."""
    station_keys = (WINDOW, "station_id")
    rank_window = Window.partitionBy(*station_keys).orderBy("value")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_offset = row_number().over(rank_window) - floor(
        count("*").over(full_window) / 2
    )
    return (
        candidates.withColumn("from_middle", rank_offset)
        .groupBy(*station_keys, "mean_temperature")
        .agg(
            (count("*") + 2 * F.max("cancelled") - 1).alias("neighbour_count"),
            *(
                F.max(when(col("from_middle") == offset, col("value"))).alias(name)
                for offset, name in enumerate(("low", "middle", "high"))
            ),
        )
    )


def _euclidean_distance(point_a: Column, point_b: Column) -> Column:
    return sqrt(sum((point_a[axis] - point_b[axis]) ** 2 for axis in _AXES))


def _cell(coordinate: Column, width: Column | float) -> Column:
    return floor(coordinate / width)

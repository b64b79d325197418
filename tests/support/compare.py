"""Order-insensitive comparison of result rows, with floating-point tolerance."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tidewatch.plans.catalog import load_reference_sql
from tidewatch.sources.schemas import TABLE_SCHEMAS

Record = dict[str, object]


def run_reference_sql(name: str, data_dir: str | Path) -> list[Record]:
    """Run the reference query ``<name>.sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table} AS FROM read_parquet('{files}')"
                )
        return connection.sql(load_reference_sql(name)).to_arrow_table().to_pylist()


def records(rows: DataFrame | Iterable[Record]) -> list[Record]:
    if isinstance(rows, DataFrame):
        return [row.asDict(recursive=True) for row in rows.collect()]
    return list(rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Record],
    expected: DataFrame | Iterable[Record],
    is_borderline: Callable[[Record], bool] = lambda row: False,
) -> None:
    """Assert that both inputs contain the same rows, ignoring order.

    Rows flagged by ``is_borderline`` lie on a threshold and may be missing from either input.
    """
    unmatched = defaultdict(list)
    for row in records(expected):
        unmatched[_exact_match_key(row)].append(row)
    unexpected = []
    for row in records(actual):
        candidates = unmatched[_exact_match_key(row)]
        match_index = next(
            (
                index
                for index, candidate in enumerate(candidates)
                if _floats_close(row, candidate)
            ),
            None,
        )
        if match_index is not None:
            del candidates[match_index]
        elif not is_borderline(row):
            unexpected.append(row)
    missing = [
        row for rows in unmatched.values() for row in rows if not is_borderline(row)
    ]
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=_exact_match_key)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=_exact_match_key)[:2]}"
    )


def assert_matches_sql(
    actual: DataFrame | Iterable[Record], name: str, data_dir: str | Path
) -> None:
    """Assert that ``actual`` matches the result of the reference SQL for query ``name``."""
    expected = run_reference_sql(name, data_dir)
    assert expected, "these tables give the query nothing to return"
    assert_same_rows(actual, expected, _is_on_threshold)


def _is_on_threshold(row: Record) -> bool:
    """Return whether floating-point rounding alone determines if the row triggers an alert."""

    def is_near(column: str, threshold: float) -> bool:
        return row.get(column) is not None and abs(abs(row[column]) - threshold) < 1e-9

    return (
        ("record_id" in row and is_near("z_score", 2.5))
        or ("tick_no" in row and is_near("change_percent", 5))
        or ("is_high" in row and is_near("volatility_score", 0.02))
        or ("is_suspect" in row and is_near("deviation", 10))
        or (row.get("alert_type") == "SENSOR_ANOMALY" and is_near("alert_value", 2.5))
    )


def _exact_match_key(row: Record) -> str:
    return repr(
        [
            (name, float if type(row[name]) is float else row[name])
            for name in sorted(row)
        ]
    )


def _floats_close(left: Record, right: Record) -> bool:
    return all(
        math.isclose(value, right[name], rel_tol=1e-9, abs_tol=1e-7)
        or (math.isnan(value) and math.isnan(right[name]))
        for name, value in left.items()
        if type(value) is float
    )

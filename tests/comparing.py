"""Helpers for loading the shared test tables and comparing Spark results against DuckDB."""

import os
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostline.queries import sql


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _decompress_gzip(data: bytes) -> str | None:
    try:
        return zlib.decompress(data, wbits=31).decode()
    except (zlib.error, UnicodeDecodeError):
        return None


class DuckDBReference:
    """A DuckDB reference database that exposes each snapshot table as a view that tests can override."""

    def __init__(self, snapshot_dir: str) -> None:
        self.folder = snapshot_dir
        self.db = duckdb.connect(config={"temp_directory": ""})
        for path in Path(snapshot_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self.db.sql(f"CREATE VIEW given_{path.stem} AS FROM '{file_pattern}'")
            self.replace(path.stem, f"FROM given_{path.stem}")

    def replace(self, table_name: str, query: str) -> None:
        """Redefine a table's view as ``query``. The original rows remain available as ``given_<table_name>``."""
        self.db.sql(f"CREATE OR REPLACE VIEW {table_name} AS {query}")

    def keep(self, name: str) -> None:
        """Materialize a statement from the SQL library as a table of the same name."""
        self.db.sql(f"CREATE OR REPLACE TABLE {name} AS {sql.build_statement(name)}")

    def unpack_downloads(self) -> None:
        """Create ``unpacked`` (deduplicated downloads as text or null) and ``delivered_files`` (all station files)."""
        downloads = self.rows("SELECT DISTINCT * FROM station_downloads")
        texts = pa.array(
            [_decompress_gzip(data) for data in downloads["gzip_bytes"].to_pylist()],
            pa.string(),
        )
        self.db.from_arrow(
            downloads.drop_columns("gzip_bytes").append_column("content", texts)
        ).create("unpacked")
        self.db.sql(
            """CREATE TABLE delivered_files AS FROM given_station_files UNION ALL
            SELECT * REPLACE (coalesce(content, '') AS content)
            FROM unpacked ANTI JOIN given_station_files USING (file_id)"""
        )

    def rows(self, query: str) -> pa.Table:
        """Run a query and return the result as an Arrow table."""
        return self.db.sql(query).to_arrow_table()

    def result(self, name: str) -> pa.Table:
        """Run a statement from the SQL library and return the result as an Arrow table."""
        return self.rows(sql.build_statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            assert left.null_count == right.null_count, f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        elif not left.equals(right):
            index = next(i for i in range(len(left)) if left[i] != right[i])
            raise AssertionError(
                f"{field.name} differs:\n{actual.slice(index, 1).to_pylist()}\n{expected.slice(index, 1).to_pylist()}"
            )

"""The archive of old window files: decoded, compacted and imported. Expected rows are read
from the same files one by one."""

import io
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import data_dir
from rewardloom.plans import stored_windows as S
from rewardloom.session import fresh_folder
from rewardloom.sources import legacy_files, tables

COLUMNS = ["block.height", "block.timestamp.iso8601", "keeper_address", "instruction_type", "transaction_id"]


def window_tables(root):
    """The rows of every file named like a window, by (after, till)."""
    found = {}
    for file in pq.read_table(f"{root}/window_files.parquet").to_pylist():
        day, _, rest = file["name"].removeprefix("raw/").partition("/")
        if rest.endswith("Z.parquet") and len(rest) == 49:
            table = pq.read_table(io.BytesIO(file["content"]))
            found[rest[:20], rest[21:41]] = (
                [tuple(r[c] for c in COLUMNS) for r in table.to_pylist()] if table.num_columns else [])
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive(spark, scale):
    root = data_dir(scale)
    files = window_tables(root)
    compacted = Counter((str(r.day), *r[1:]) for r in S.compact_stored_windows(spark, root).collect())
    assert compacted == Counter((after[:10], *row) for (after, _), rows in files.items() for row in rows)

    inside = {after: {row for row in rows if after < row[1] <= till} for (after, till), rows in files.items()}
    imported = S.legacy_raw_import(spark, root).collect()
    assert Counter(tuple(r[:5]) for r in imported) == Counter(row for rows in inside.values() for row in rows)
    label = lambda after: after[:19].replace("-", "").replace(":", "")
    by_window = defaultdict(int, Counter(r.window_id for r in imported))

    manifest = S.legacy_import_manifest(spark, root).collect()
    ids = sorted(r.window_id for r in manifest)
    known = {label(after): len(rows) for (after, _), rows in files.items()}
    assert len(set(ids)) == len(ids) and ids[0] == min(known) and ids[-1] == max(known)
    for r in manifest:
        assert (r.stored_rows, r.row_count) == (
            (known[r.window_id], by_window[r.window_id]) if r.window_id in known else (None, None))
        assert (r.window_end - r.window_start).total_seconds() == 600
    assert sum(r.row_count or 0 for r in manifest) == len(imported)


def test_days_compacted_again_are_replaced_and_have_one_file(spark, sf001, tmp_path):
    files = tables.window_files(spark, sf001)
    S.run_compaction(files, str(tmp_path))
    first = spark.read.parquet(str(tmp_path)).count()
    S.run_compaction(files, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == first > 0
    assert all(len(list(day.glob("*.parquet"))) == 1 for day in tmp_path.glob("day=*"))


def test_files_with_colons_and_older_columns_are_read_from_a_folder(spark, tmp_path):
    """Made-up files: one with the columns' first names, an empty one, and a stray upload."""
    day = tmp_path / "raw" / "2026-02-01"
    day.mkdir(parents=True)
    name = "2026-02-01T00:{}:00Z-2026-02-01T00:{}:00Z.parquet"
    old = pa.table({"block.height": [7], "block.timestamp.iso8601": ["2026-02-01T00:05:00Z"],
                    "program_keeper_address": ["k"], "instruction_type": ["CachePrices"]})
    pq.write_table(old, day / name.format("00", "10"))
    pq.write_table(pa.table({}), day / name.format("10", "20"))
    (day / (name.format("20", "30") + ".tmp")).write_bytes(b"cut off")
    files = legacy_files.files_under(spark, str(tmp_path))
    assert [tuple(r[1:]) for r in legacy_files.stored_rows(files).collect()] == [
        (7, "2026-02-01T00:05:00Z", "k", "CachePrices", None)]
    assert sorted(r.stored_rows for r in legacy_files.stored_counts(files).collect()) == [0, 1]


def test_an_archive_without_windows(spark):
    files = spark.createDataFrame([("raw/", bytearray())], "name string, content binary")
    out = fresh_folder(spark, "test-archive")
    S.run_import(files, f"{out}/i", f"{out}/m")
    assert S.read_ingested(spark, f"{out}/i", f"{out}/m").count() == 0

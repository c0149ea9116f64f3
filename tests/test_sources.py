"""A bank is refused if any file of a table departs from the declared schema."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ledgerline.schema import TABLES
from ledgerline.sources.bank import SchemaMismatch, check_files

GOOD = pa.table({"rid": pa.array([1], pa.int64()), "rname": ["North"]})


@pytest.mark.parametrize("name", ["a.parquet", "z.parquet"])
@pytest.mark.parametrize("bad", [
    GOOD.drop_columns(["rname"]),
    GOOD.append_column("extra", pa.array([1])),
    GOOD.set_column(0, "rid", pa.array([1], pa.int32())),
], ids=["missing", "extra", "type"])
def test_one_differing_file_is_refused(spark, tmp_path, name, bad):
    pq.write_table(GOOD, tmp_path / "m.parquet")
    pq.write_table(GOOD, tmp_path / "n o.parquet")
    check_files(spark, str(tmp_path), TABLES["regions"])
    pq.write_table(bad, tmp_path / name)
    with pytest.raises(SchemaMismatch, match=name):
        check_files(spark, str(tmp_path), TABLES["regions"])

"""The command line lists and runs jobs by name."""

import os

import pyarrow.parquet as pq

from eventide.__main__ import main


def test_run_writes_output(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    main(["run", "hourly_top_driver", "--data", os.path.join(data_root, "sf0.001"), "--out", out])
    table = pq.read_table(out)
    assert table.num_rows > 0 and table.column_names == ["window_end", "driver_id", "tips"]

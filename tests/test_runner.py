"""The command-line runner writes a job's result as Parquet."""

from meterlens.__main__ import main


def test_runner_writes_parquet(spark, tables, tmp_path):
    out = tmp_path / "acorn"
    main(["meters.households_per_acorn", tables, str(out)])
    written = spark.read.parquet(str(out))
    assert written.columns == ["acorn", "num_houses"]
    assert written.count() > 0

"""Each job against its expected-result SQL, run by DuckDB over the same Parquet tables."""

import pytest

from meterlens.plans import meters, ml


def test_median_rank_is_within_tolerance(spark, tables):
    import duckdb
    con = duckdb.connect()
    result = meters.median_energy_by_tariff(spark, tables)
    got = {r["stdortou"]: r for r in result.collect()}
    joined = con.execute(f"""
        SELECT h.stdortou, d.energy_sum::DOUBLE AS v FROM read_parquet('{tables}/daily_energy.parquet') d
        JOIN read_parquet('{tables}/households.parquet') h ON d.lclid = h.lclid
        WHERE d.energy_sum IS NOT NULL""").fetchall()
    groups = {}
    for tariff, v in joined:
        groups.setdefault(tariff, []).append(v)
    assert set(groups) == set(got)
    for tariff, values in groups.items():
        values.sort()
        n = len(values)
        assert got[tariff]["n_days"] == n
        m = got[tariff]["median_energy_sum"]
        below = sum(1 for v in values if v < m)
        at_or_below = sum(1 for v in values if v <= m)
        assert below - 0.01 * n <= n / 2 <= at_or_below + 0.01 * n

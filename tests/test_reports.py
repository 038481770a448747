"""SQL scripts: the yearly report, chaining, and bounded previews."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, rows, sql_rows
from quarry.plans import reports


def test_yearly_activity_matches_sql(spark, data_dir):
    got = rows(reports.sql_report(spark, data_dir))
    assert_same_rows(got, sql_rows(data_dir, reports.YEARLY_ACTIVITY_SQL))
    assert got == sorted(got) and all(r[5] <= r[4] <= r[1] for r in got)


def test_any_script_chains_and_previews(spark, capfd):
    script = [("twice", "SELECT n * 2 AS n, NULL AS nothing FROM numbers"), ("large", "SELECT * FROM twice WHERE n > 90"),
              ("both", "SELECT count(*) AS large, (SELECT count(*) FROM twice) AS every, (SELECT max(n) FROM numbers) AS top FROM large")]
    result = reports.run_sql_script(spark, script, preview_rows=5, numbers=spark.range(100).toDF("n"))
    assert rows(result) == [(54, 100, 99)] == rows(spark.sql("SELECT * FROM both"))
    printed = capfd.readouterr().out
    assert [printed.count(f"- {name} -") for name, _ in script] == [1, 1, 1]
    assert printed.count("only showing top 5 rows") == 2
    with pytest.raises(ValueError):
        reports.run_sql_script(spark, [])

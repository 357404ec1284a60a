"""The command-line runner lists and runs jobs."""

import os

from tarmac import __main__ as cli


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(cli.jobs()) and all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_writes_result(spark, sf01, tmp_dir):
    out = os.path.join(tmp_dir, "severity")
    assert cli.main(["run", "severity_distribution", sf01, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf01}/incidents.parquet") \
        .select("severity").distinct().count()
    assert cli.main(["run", "no_such_job", sf01]) == 2

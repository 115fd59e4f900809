"""The command line lists the named jobs and runs one."""

from __future__ import annotations

from sendlist.__main__ import main


def test_run_prints_rows(spark, sf_small, capsys):
    assert main(["run", "dashboard_totals", sf_small, "--show", "5"]) == 0
    assert "completed" in capsys.readouterr().out


def test_requests_command_runs_a_batch(spark, sf_small, capsys, tmp_path):
    spark.conf.set("spark.sendlist.outputRoot", str(tmp_path / "out"))
    spark.conf.set("spark.sendlist.ledgerRoot", str(tmp_path / "ledger"))
    try:
        from sendlist.plans.ledger import validate_requests
        from sendlist.sources.tables import Tables

        ids = [r.id for r in validate_requests(Tables(spark, sf_small).requests).filter("error IS NULL").orderBy("id").limit(2).collect()]
        assert main(["requests", sf_small, *map(str, ids)]) == 0
        assert "request_id" in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sendlist.outputRoot")
        spark.conf.unset("spark.sendlist.ledgerRoot")

"""The command-line entry point lists reports and runs one into a Parquet folder."""

from __future__ import annotations

from tagstream.__main__ import main, reports


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "status_league_leaderboard" in out and "timezone_leaderboard" in out
    assert len(reports()) >= 50


def test_run_to_parquet(spark, tables, scratch):
    out = f"{scratch}/board"
    assert main(["status_league_leaderboard", tables["sf0.001"], "--output", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [2, 3, 4, 5, 6]

"""The command-line runner lists and runs named jobs."""

from eventlens.__main__ import _literal, main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "funnel_report" in out and "scheduled_trailing_week_funnel" in out


def test_literal_parameters():
    assert _literal("7") == 7 and _literal("0.25") == 0.25 and _literal("2026-01-31") == "2026-01-31"


def test_run_with_parameters(spark, data_dir, tmp_path, capsys):
    out = tmp_path / "counts"
    code = main(["run", "sampled_funnel_counts", "--tables", str(data_dir / "sf0.001"),
                 "--param", "fraction=0.5", "--out", str(out), "--show", "1"])
    assert code == 0 and out.exists()
    assert "sampled_units" in capsys.readouterr().out

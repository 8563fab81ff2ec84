from playlake.__main__ import main

from conftest import sf_dir


def test_run_writes_output(spark, tmp_path, capsys):
    out = str(tmp_path / "users")
    assert main(["run", "dim_users", "--tables", sf_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["list"]) == 0
    assert "songplays_keyed" in capsys.readouterr().out


def test_failed_checks_set_the_exit_status(spark, capsys):
    # Repeated rows in the log repeat fact ids, so the unique-key check fails.
    assert main(["run", "quality_gate", "--tables", sf_dir("sf0.01")]) == 1
    assert main(["run", "check_not_empty", "--tables", sf_dir("sf0.001")]) == 0

"""The command-line runner lists and runs the named jobs."""

from __future__ import annotations

from comptoir.__main__ import JOBS, main

from .conftest import tables_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)
    assert len(JOBS) == 68


def test_run_writes_the_result(spark, scratch):
    assert main(["run", "state_revenue_totals", tables_dir("sf0.001"), "--output", f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert sorted(written.columns) == ["state", "ventes_dep"] and written.count() > 0


def test_parameters_take_their_defaults_type():
    from comptoir.__main__ import job_parameters
    from comptoir.plans import addresses, text

    assert job_parameters(addresses.department_addresses, ["department=01"]) == {"department": "01"}
    assert job_parameters(text.top_words, ["k=20"]) == {"k": 20}
    assert job_parameters(text.frequent_words_approx, ["support=0.01"]) == {"support": 0.01}


def test_run_with_a_parameter(spark, scratch):
    assert main(["run", "top_words", tables_dir("sf0.001"), "--param", "k=5", "--output", f"{scratch}/top"]) == 0
    assert spark.read.parquet(f"{scratch}/top").count() == 5

from strata.__main__ import main
from strata.plans.catalog import JOBS


def test_every_job_is_a_function_of_session_and_folder():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_list_prints_job_names(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert {line.split()[0] for line in lines} == set(JOBS)
    assert all(len(line.split()) > 1 for line in lines)

"""End-to-end CLI tests: fit, generate and compare on CSV data, and list and run jobs."""

import json

import pandas as pd

from tabweave.cli import main
from tabweave.plans import all_jobs
from tests.support import get_latest_run_dir


def test_fit_generate_and_compare(spark, tmp_path, capsys):
    real_path, spec_path, model_path, synthetic_path = (
        str(tmp_path / name) for name in ("real.csv", "spec.json", "model", "made")
    )
    lines = [
        "price,kind",
        *(f"{i / 4},k{i % 3}" for i in range(200)),
        "oops,k1",
        "1.5,",
    ]
    (tmp_path / "real.csv").write_text("\n".join(lines))
    fields = [
        {"name": "price", "type": "decimal"},
        {"name": "kind", "type": "categorical"},
    ]
    (tmp_path / "spec.json").write_text(json.dumps(fields))

    main(["fit", real_path, model_path, "--spec", spec_path, "--format", "csv"])
    main(["generate", model_path, synthetic_path, "--rows", "77", "--format", "csv"])
    main(["compare", real_path, synthetic_path, "--spec", spec_path, "--format", "csv"])
    rows = pd.concat(
        map(pd.read_csv, get_latest_run_dir(spark, synthetic_path).glob("*.csv"))
    )
    assert (
        len(rows) == 77
        and rows.price.between(0, 50).all()
        and set(rows.kind) == {"k0", "k1", "k2"}
    )
    assert "|price|200|77|" in capsys.readouterr().out.replace(" ", "")


def test_list_and_run_jobs(spark, small_dir, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_jobs()
    )
    for _ in range(2):
        main(["run", "clean_real_table", small_dir, str(tmp_path)])
    report = json.loads(
        (get_latest_run_dir(spark, tmp_path) / "report.json").read_text()
    )
    assert (
        len(pd.read_parquet(get_latest_run_dir(spark, tmp_path / "result")))
        == report["n_complete"]
        < report["n_rows"]
    )

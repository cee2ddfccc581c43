"""Extend the smallest test tables with edge cases: skewed keys, duplicates, single-row groups and unusual values.

All added rows, including the corrupted text, are synthetic test data.
"""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tabweave.plans.catalog import SCHEMAS

NAN, INF = math.nan, math.inf

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    '""',
    '"',
    'a"b',
    "a,b",
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\t x \t",
    "#x",
    "é",
    "é",
    "￿",
    "\U0001f4f1",
    "﻿x",
    "a\x00b",
    "x" * 20_000,
]

EDGE_CASE_TIMESTAMPS = [
    "2024/03/10 02:30",
    "2024/11/03 01:30",
    "1969/12/31 23:59",
    "2024/02/29 00:00",
    "2023/02/29 00:00",
    "2024/01/01 24:00",
    "2024/1/01 10:00",
    " 2024/01/01 10:00",
    "2024/01/01 10:00\n",
    "2024/01/01 10:00:00",
    "２024/01/01 10:00",
    "2024/07/01 00:00",
]

EDGE_CASE_CSV_LINES = [
    "1,2,3,4,5,6",
    "+1.,.5,-0,1e3,1E-3,007",
    '" 1",2,3,4,5,6',
    ' "1" ,"",NA,"null",NaN,',
    "1,2,3,4,5,1e999",
    "1,2,3,4,5,0x10",
    "1,2,3,4,5,Infinity",
    "1,2,3,4,5,6,",
    "1,2,3,4,5,\t6",
    "1,2,3,4,5,٦",
    '1,2,3,4,5,"',
    "1,2,3,4,5,.",
    "1,2,3,4,5,na",
    "   ",
    "\t",
    " revenue,cost,stock,payroll,debt,margin",
    "," * 30_000,
    "1,2,3,4,5," + "1" * 50_000 + "x",
    '""1"",2,3,4,5,6',
    "1,2,3,4,5,6\r",
]


def write_edge_case_tables(source_dir, target_dir):
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extra_rows = [
            {table.column_names[0]: 10**12 + 7 * i, **row}
            for i, row in enumerate(_EDGE_CASE_GENERATORS[name]())
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )


def _generate_payments():
    base = {
        "merchant_id": -1,
        "paid_at": "2024/05/05 10:00",
        "amount": 9.99,
        "fee": 0.0,
        "units": 1,
        "channel": "web",
    }
    base |= {
        "sector": "s",
        "abroad": False,
        "memo": "m",
        "received_at": datetime(2024, 3, 10, 2, 30, 0, 999_999),
    }
    yield from [{**base, "payment_id": -5}] * 900
    yield from (
        {**base, "paid_at": text, "amount": float(i)}
        for i, text in enumerate(EDGE_CASE_TIMESTAMPS)
    )
    yield from (
        {**base, "channel": text[:50], "memo": text, "merchant_id": -2}
        for text in EDGE_CASE_STRINGS
    )
    yield from (
        {**base, "amount": value, "fee": -0.0}
        for value in (NAN, INF, -INF, None, -0.0, 0.0, 1e12)
    )
    yield {
        **base,
        "merchant_id": -3,
        "received_at": datetime(1969, 12, 31, 23, 59, 59, 500_000),
    }
    yield {**base, "merchant_id": None}


_BASE_LOAN = {
    "age": 30,
    "income": 1e4,
    "principal": 500.0,
    "rate": 5.0,
    "opened_on": "2020-01-01",
}
_BASE_LOAN |= {"product": "auto", "grade": "A", "defaulted": False}


def _generate_loans():
    base = {**_BASE_LOAN, "holder": "h", "remark": "r"}
    yield from [base] * 150
    yield from (
        {**base, "holder": text, "remark": text, "age": 20 + i}
        for i, text in enumerate(EDGE_CASE_STRINGS)
    )
    yield from (
        {**base, "opened_on": text}
        for text in ("2020-1-01", "2020-02-30", "2020-01-01 ", "1960-06-01", "")
    )
    yield from ({**base, "rate": value} for value in (NAN, INF, None))
    yield {**base, "product": "only real"}


def _generate_loan_candidates():
    yield {**_BASE_LOAN, "maker": "single"}
    yield {**_BASE_LOAN, "maker": "no complete row", "income": NAN}
    yield from [{**_BASE_LOAN, "maker": "collapsed", "rate": 7.1}] * 300
    yield from (
        {
            **_BASE_LOAN,
            "maker": "",
            "age": 200 * i,
            "product": "only synthetic",
            "rate": -i / 3,
        }
        for i in range(4)
    )


def _generate_trial_candidates():
    yield from _generate_loan_candidates()
    yield from (
        {**_BASE_LOAN, "maker": "m", "opened_on": text}
        for text in ("2020-1-01", "1960-06-01", "1960-05-31", None)
    )
    yield from (
        {**_BASE_LOAN, "maker": "m", "grade": text, "age": -1}
        for text in ("a", "A ", "A", None)
    )
    yield from ({**_BASE_LOAN, "maker": "near", "income": 1e4 + i} for i in range(90))


def _generate_csv_lines():
    return (
        {"file_name": "odd.csv", "line_no": i + 1, "line_text": text}
        for i, text in enumerate(EDGE_CASE_CSV_LINES)
    )


def _generate_requests():
    base = {"n_rows": 3, "requested_at": datetime(2020, 1, 1)}
    yield from [{**base, "request_id": -1, "n_rows": 9000}] * 20
    yield from ({**base, "n_rows": n, "temperature": -1.0} for n in (None, -1, 0))
    yield from ({**base, "temperature": t} for t in (0.0, NAN, INF, 1e308))
    yield from (
        {**base, "column_temperatures": [1.0] * 4 + [t]}
        for t in (0.0, None, NAN, -INF, -1.0)
    )
    yield from (
        {**base, "n_rows": 0, "column_temperatures": column_temps}
        for column_temps in (None, [], [1.0] * 6)
    )


_BASE_LOG_RECORD = {"logged_at": datetime(2024, 6, 1)}


def _generate_runs():
    base = {"model_kind": "gan", "started_at": datetime(2024, 1, 1)}
    yield {
        **base,
        "run_id": -1,
        "patience": 0,
        "n_critic_initial": 0,
        "kl_max": NAN,
        "beta_warmup": 0,
    }
    yield {
        **base,
        "run_id": -2,
        "patience": 1,
        "n_critic_initial": 1,
        "kl_max": INF,
        "beta_warmup": -3,
    }


def _steps():
    for run_id in (-1, -2, -3):
        for epoch in range(1, 400):
            yield {
                **_BASE_LOG_RECORD,
                "run_id": run_id,
                "epoch": epoch,
                "batch_no": 1,
                "w_est": math.sin(epoch / 9) / 9,
                "d_loss": 1.0,
            }
    yield from (
        {
            **_BASE_LOG_RECORD,
            "run_id": -3,
            "epoch": 2,
            "batch_no": 1,
            "w_est": v,
            "g_loss": v,
        }
        for v in (2.0, NAN, None)
    )
    yield from [
        {
            **_BASE_LOG_RECORD,
            "entry_id": -1,
            "run_id": -4,
            "epoch": 1,
            "batch_no": 1,
            "d_loss": -INF,
        }
    ] * 500


def _generate_checks():
    loss_terms = dict.fromkeys(
        ["mse", "log_loss", "kl", "sliced", "corr_gap", "share_kl"], 0.5
    )
    for run_id, values in {
        -1: [NAN, None, -INF, 2e9],
        -2: [0.5] * 22 + [0.1],
        -3: [0.5] * 21 + [0.1, 0.09995],
    }.items():
        yield from (
            {
                **_BASE_LOG_RECORD,
                "run_id": run_id,
                "epoch": 5 * i,
                "swd": v,
                "loss_terms": loss_terms,
            }
            for i, v in enumerate(values, 1)
        )
    yield {
        "logged_at": datetime(2000, 1, 1),
        "run_id": -4,
        "epoch": 5,
        "swd": 0.3,
        "loss_terms": loss_terms,
    }
    yield {
        "logged_at": datetime(2030, 1, 1),
        "run_id": -4,
        "epoch": 5,
        "loss_terms": {**loss_terms, "kl": INF},
    }


def _make_edge_case_vectors(width):
    return [
        None,
        [],
        [1.0] * (width + 1),
        *([0.5] * (width - 1) + [invalid] for invalid in (None, NAN, INF, -INF)),
    ]


def _generate_critic_rows():
    base = {
        "run_id": -1,
        "epoch": 1,
        "is_real": True,
        "features": [0.1] * 16,
        "critic_score": 0.5,
    }
    yield from ({**base, "is_real": i % 3 == 0} for i in range(400))
    yield from ({**base, "features": vector} for vector in _make_edge_case_vectors(16))
    yield from ({**base, "critic_score": score} for score in (None, NAN, INF))
    yield from ({**base, "epoch": 2, "is_real": is_real} for is_real in (True, False))
    yield {**base, "epoch": 3}


def _generate_autoencoder_rows():
    base = {
        "run_id": -1,
        "epoch": 1,
        "loan_id": 10**12,
        "mu": [0.0] * 8,
        "logvar": [0.0, -50.0, 900.0, 1e-9] * 2,
    }
    base |= {"recon": [0.0, 40.0, -40.0, 1e100, 7.5], "logits": [3.0] * 13}
    yield from [base] * 100
    for name in ("mu", "logvar", "recon", "logits"):
        yield from (
            {**base, name: vector}
            for vector in _make_edge_case_vectors(len(base[name]))
        )
    yield from ({**base, "loan_id": loan_id} for loan_id in (None, -1))
    yield {**base, "epoch": 2, "logits": [-5000.0, 5000.0] * 6 + [0.0]}


def _generate_field_specs():
    base = {
        "source_table": "loans",
        "field_no": 1,
        "field_name": "opened_on",
        "data_type": "datetime",
    }
    return (
        {**base, "spec_name": f"odd {fmt}", "datetime_format": fmt}
        for fmt in ("", "%", "%%Y", "%Y%", "%b", "x%d")
    )


def _generate_directions():
    return (
        {"weights": weights}
        for weights in [
            *_make_edge_case_vectors(16)[1:],
            [0.0] * 16,
            [0.0] * 15 + [2.0],
            [3.0] + [0.0] * 15,
        ]
    )


_EDGE_CASE_GENERATORS = {
    "payments": _generate_payments,
    "loans": _generate_loans,
    "loan_candidates": _generate_loan_candidates,
    "trial_candidates": _generate_trial_candidates,
    "pump_readings": lambda: [{"air_temp": INF}],
    "csv_lines": _generate_csv_lines,
    "synth_requests": _generate_requests,
    "train_runs": _generate_runs,
    "train_steps": _steps,
    "validation_checks": _generate_checks,
    "critic_rows": _generate_critic_rows,
    "autoencoder_rows": _generate_autoencoder_rows,
    "field_specs": _generate_field_specs,
    "probe_directions": _generate_directions,
}

"""End-to-end jobs that fit a synthesizer and generate synthetic rows."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, create_map, explode, expr, lit, when

from tabweave.commands import run_command
from tabweave.functions.columns import double_array_literal
from tabweave.metrics.report import compare_columns
from tabweave.operators.sampling import is_held_out, generate_row_numbers
from tabweave.plans.catalog import (
    LATENT_SEED,
    LEDGER,
    LOANS,
    PAYMENTS,
    PUMP_READINGS,
    SEED,
    load_complete_candidates,
    load_complete_loans,
    load_distinct_payments,
    table,
)
from tabweave.sources.csv_files import (
    parse_decimal_lines,
    read_numbered_lines,
    write_numbered_lines,
)
from tabweave.sources.files import pin_settings, write_json
from tabweave.sources.stored_specs import load_spec
from tabweave.sources.tables import read_table, write_table
from tabweave.sources.versions import current_version, versioned
from tabweave.spec import TableSpec
from tabweave.synthesizers import (
    AdversarialConfig,
    AdversarialSynthesizer,
    CopulaSynthesizer,
    LatentConfig,
    LatentSynthesizer,
    Synthesizer,
)
from tabweave.synthesizers.refinement import Refinement
from tabweave.synthesizers.serving import (
    ROWS_PER_PART,
    generate_into,
    validate_requests,
    serve_requests,
)
from tabweave.workspace import run_concurrently, make_staging_path, stage

# Released tables use marginals fitted on all real rows; only the networks train on a subset.
ADVERSARIAL_RELEASE_CONFIG = AdversarialConfig(seed=SEED, margins_from_all=True)
LATENT_RELEASE_CONFIG = LatentConfig(seed=LATENT_SEED, margins_from_all=True)

SCENARIOS = {"cool": 0.5, "plain": 1.0, "hot": 1.5}
_BULK_BATCH_SIZE = 1024


@versioned
def adversarial_synthesis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AdversarialConfig = ADVERSARIAL_RELEASE_CONFIG,
    use_best_round: bool = False,
) -> DataFrame:
    """Train a generator against a critic on the loans and write a synthetic table of equal size."""
    model = AdversarialSynthesizer.fit(
        table(spark, data_dir, "loans"), LOANS, config, key=["loan_id"]
    )
    write_table(model.history(), f"{out_dir}/history")
    selected_model = model.at_best_round() if use_best_round else model
    return _write_synthetic_rows(
        model, selected_model.generate(model.n_fitted, seed=config.seed), out_dir
    )


@versioned
def latent_synthesis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: LatentConfig = LATENT_RELEASE_CONFIG,
) -> DataFrame:
    """Train an autoencoder on the loans and write a synthetic table of equal size from the reloaded best model."""
    model = LatentSynthesizer.fit(
        table(spark, data_dir, "loans"),
        LOANS,
        config,
        ["loan_id"],
        f"{out_dir}/training",
    )
    return _write_synthetic_rows(
        model, model.generate(model.n_fitted, seed=config.seed), out_dir
    )


def command_line_synthesis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the pump readings via the CLI, stopping and resuming once, then generate from the best and last rounds.

    Row 0 of each snapshot lists the mean critic loss of every round.
    """
    out_dir = out_dir or make_staging_path(spark, "command_line_synthesis")
    spec_path = f"{out_dir}/spec.json"
    model_dir = f"{out_dir}/model"
    pin_settings(spark, spec_path, PUMP_READINGS.to_records())
    options = f"--kind adversarial --key reading_id --seed {SEED} --batch-size 64 --rounds 100 --patience 20"
    fit_args = [
        "fit",
        f"{data_dir}/pump_readings.parquet",
        model_dir,
        "--spec",
        spec_path,
        *options.split(),
    ]
    run_command(spark, [*fit_args, "--stop-after", "7"])
    run_command(spark, fit_args)
    model = Synthesizer.load(spark, model_dir)

    def generate_snapshot(name: str, round_no: int) -> DataFrame:
        run_command(
            spark,
            [
                "generate",
                model_dir,
                f"{out_dir}/{name}",
                "--round",
                name,
                "--seed",
                str(SEED),
            ],
        )
        return read_table(spark, current_version(spark, f"{out_dir}/{name}")).select(
            lit(name).alias("snapshot"),
            "row_no",
            lit(round_no).alias("round_no"),
            when(
                col("row_no") == 0,
                double_array_literal(record["d_loss"] for record in model.records),
            ).alias("d_losses"),
            *PUMP_READINGS.names,
        )

    best_df, last_df = run_concurrently(
        spark,
        partial(generate_snapshot, "best", model.best_round),
        partial(generate_snapshot, "last", len(model.records)),
    )
    return best_df.union(last_df)


@versioned
def latent_scores_and_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: LatentConfig = LATENT_RELEASE_CONFIG,
) -> DataFrame:
    """Train an autoencoder on the pump readings until it plateaus; write its history and synthetic rows with scores."""
    readings = table(spark, data_dir, "pump_readings")
    model = LatentSynthesizer.fit(
        readings, PUMP_READINGS, config, ["reading_id"], f"{out_dir}/training"
    )
    write_table(model.history(), f"{out_dir}/history")
    return _write_synthetic_rows(
        model,
        model.generate(model.n_fitted, seed=config.seed, with_scores=True),
        out_dir,
    )


@versioned
def csv_adversarial_synthesis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_rows: int = 1000,
    config: AdversarialConfig = ADVERSARIAL_RELEASE_CONFIG,
) -> DataFrame:
    """Quick start: fit the adversarial synthesizer on all-decimal CSV files and write synthetic rows as CSV."""
    model = AdversarialSynthesizer.fit(
        _load_ledger_from_csv(spark, data_dir, out_dir), LEDGER, config
    )
    write_table(model.history(), f"{out_dir}/history")
    return write_table(
        model.generate(n_rows, seed=config.seed), f"{out_dir}/synthetic", "csv"
    )


@versioned
def csv_latent_synthesis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_rows: int = 1000,
    config: LatentConfig = LATENT_RELEASE_CONFIG,
) -> DataFrame:
    """Quick start: fit the latent synthesizer on all-decimal CSV files and write synthetic rows as CSV."""
    ledger = _load_ledger_from_csv(spark, data_dir, out_dir)
    model = LatentSynthesizer.fit(ledger, LEDGER, config, folder=f"{out_dir}/training")
    return write_table(
        model.generate(n_rows, seed=config.seed), f"{out_dir}/synthetic", "csv"
    )


@versioned
def copula_synthesis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    joint_levels: bool = True,
) -> DataFrame:
    """Synthesize the large payments table, which has many tied values, from its exact marginals and a single copula."""
    model = CopulaSynthesizer.fit(
        table(spark, data_dir, "payments"), PAYMENTS, joint_levels=joint_levels
    )
    return _write_synthetic_rows(
        model, model.generate(model.n_fitted, seed=SEED), out_dir
    )


@versioned
def stored_spec_synthesis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec_name: str = "loans",
    source: str = "loans",
) -> DataFrame:
    """Synthesize a table from a spec stored in ``field_specs``, including providers, so new tables need no code."""
    spec = load_spec(table(spark, data_dir, "field_specs"), spec_name)
    model = CopulaSynthesizer.fit(
        read_table(spark, f"{data_dir}/{source}.parquet"), spec
    )
    synthetic_df = model.generate(model.n_fitted, seed=SEED)
    return _write_synthetic_rows(model, synthetic_df, out_dir)


@versioned
def conditional_synthesis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate a class-balanced table with as many rows per ``defaulted`` value as there are loans."""
    fields = TableSpec(field for field in LOANS.modelled if field.name != "defaulted")
    model = CopulaSynthesizer.fit(
        table(spark, data_dir, "loans"), fields, by=["defaulted"]
    )
    balanced_df = model.generate_per_group(model.n_fitted, seed=SEED)
    return _write_synthetic_rows(model, balanced_df, out_dir)


@versioned
def merchant_synthesis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit one small synthesizer per merchant in a single grouped fit and generate as many rows as each merchant has."""
    fields = PAYMENTS.select("amount", "fee", "units", "channel")
    payments = load_distinct_payments(spark, data_dir, fields.names, ["merchant_id"])
    model = CopulaSynthesizer.fit(payments, fields, ["merchant_id"])
    return _write_synthetic_rows(model, model.generate_per_group(seed=SEED), out_dir)


def temperature_sweep(
    spark: SparkSession, data_dir: str, scenarios: Mapping[str, float] = SCENARIOS
) -> DataFrame:
    """Generate loans for each scenario from one model, scaling its noise by the scenario's temperature."""
    model = CopulaSynthesizer.fit(table(spark, data_dir, "loans"), LOANS.continuous)
    scenario_map = create_map(
        *(lit(item) for scenario in scenarios.items() for item in scenario)
    )
    df = generate_row_numbers(spark, model.n_fitted).select(
        "row_no", explode(scenario_map).alias("scenario", "temperature")
    )
    return model.fill(df, ["scenario", "row_no"], SEED, col("temperature"))


@versioned
def saved_model_generation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate from a fitted model and its reloaded copy, which produces the same rows without the source table."""
    model_path = f"{out_dir}/model"
    fitted_model = _fit_loan_copula(spark, data_dir)
    fitted_model.save(model_path)

    def generate_rows(model: Synthesizer, origin: str) -> DataFrame:
        return model.generate(model.n_fitted, seed=SEED).select(
            lit(origin).alias("origin"), "*"
        )

    fitted_df, loaded_df = run_concurrently(
        spark,
        lambda: generate_rows(fitted_model, "fitted"),
        lambda: generate_rows(Synthesizer.load(spark, model_path), "loaded"),
    )
    return fitted_df.unionByName(loaded_df)


def bulk_generation_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, multiple: int = 5
) -> DataFrame:
    """Write ``multiple`` times the fitted number of loans, stopping midway and resuming from the saved model."""
    out_dir = out_dir or make_staging_path(spark, "bulk_generation_restart")
    model_path = f"{out_dir}/model"
    if not Synthesizer.is_saved(spark, model_path):
        _fit_loan_copula(spark, data_dir).save(model_path)
    model = Synthesizer.load(spark, model_path)
    n_rows = multiple * model.n_fitted
    rows_per_part = min(math.ceil(n_rows / 2), ROWS_PER_PART)
    write_missing_parts = partial(
        generate_into,
        spark,
        model_path,
        f"{out_dir}/rows",
        n_rows,
        rows_per_part,
        seed=SEED,
    )
    write_missing_parts(max_parts=1)
    output_table = write_missing_parts()
    return output_table.read().select(
        "row_no", expr(f"row_no div {_BULK_BATCH_SIZE} AS batch_no"), *model.spec.names
    )


@versioned
def serve_synth_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all generation requests, store the rejected ones with the reason, and serve the rest from one model."""
    model = _fit_loan_copula(spark, data_dir)
    requests = validate_requests(
        table(spark, data_dir, "synth_requests").distinct(), model
    )
    synthetic_df, _ = run_concurrently(
        spark,
        lambda: _write_synthetic_rows(
            model, serve_requests(requests, model, SEED), out_dir
        ),
        lambda: write_table(
            requests.filter("status != 'served'"), f"{out_dir}/rejected"
        ),
    )
    return synthetic_df


def adversarial_refine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Iteratively filter the pooled candidates to those that a critic classifies as real loans."""
    loans = load_complete_loans(spark, data_dir).withColumnRenamed(
        "loan_id", "candidate_id"
    )
    work_dir = out_dir or make_staging_path(spark, "adversarial_refine")
    refined_df = Refinement(
        loans,
        load_complete_candidates(spark, data_dir),
        LOANS.modelled,
        "candidate_id",
        work_dir,
    ).run()
    return refined_df.select("candidate_id", "maker")


def compare_synthesizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all three synthesizers on the same loans and evaluate each per column against a holdout set."""
    loans = stage(
        load_complete_loans(spark, data_dir).select("loan_id", *LOANS.modelled.names)
    )
    key = ["loan_id"]
    is_holdout = is_held_out(loans, key, 0.2, seed=0)
    fit_fns = {
        "copula": CopulaSynthesizer.fit,
        "adversarial": partial(AdversarialSynthesizer.fit, key=key),
        "latent": partial(LatentSynthesizer.fit, key=key),
    }

    def fit_and_generate(name: str) -> DataFrame:
        model = fit_fns[name](loans.frame.filter(~is_holdout), LOANS.modelled)
        return model.generate(model.n_fitted, temperature=1.0, seed=SEED).withColumn(
            "synthesizer", lit(name)
        )

    synthetic_df = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(fit_and_generate, name) for name in fit_fns)),
    )
    return compare_columns(
        loans.frame.filter(is_holdout),
        stage(synthetic_df).frame,
        LOANS.modelled,
        ["synthesizer"],
    )


def _fit_loan_copula(spark: SparkSession, data_dir: str) -> CopulaSynthesizer:
    return CopulaSynthesizer.fit(table(spark, data_dir, "loans"), LOANS.modelled)


def _write_synthetic_rows(
    model: Synthesizer, synthetic_df: DataFrame, out_dir: str
) -> DataFrame:
    """Write the synthetic rows and a report of how many source rows were used and dropped."""
    write_json(model.spark, f"{out_dir}/report.json", model.source.row_counts)
    return write_table(synthetic_df, f"{out_dir}/synthetic")


def _load_ledger_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Restore the archived lines as CSV files and parse them. Count dropped lines and save them with their location."""
    write_numbered_lines(table(spark, data_dir, "csv_lines"), f"{out_dir}/exports")
    parsed_df = parse_decimal_lines(
        read_numbered_lines(spark, f"{out_dir}/exports"), "line_text", LEDGER.names
    )
    counts = Observation()
    statuses = ("ok", "incomplete", "malformed")
    lines = stage(
        parsed_df.observe(
            counts, *(expr(f"count_if(status = '{s}') AS n_{s}") for s in statuses)
        )
    ).frame
    write_json(spark, f"{out_dir}/report.json", counts.get)
    write_table(
        lines.filter("status != 'ok'").drop(*LEDGER.names), f"{out_dir}/dropped"
    )
    return lines.filter("status = 'ok'").select(*LEDGER.names)

"""Column expressions match Python and NumPy, including on edge cases."""

import math
import random
from datetime import date, datetime, timezone
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import lit, regexp_like

from tabweave.functions import draws, vectors
from tabweave.functions.columns import col
from tabweave.functions.datetimes import (
    to_epoch_seconds,
    format_epoch_seconds,
    parse_epoch_seconds,
    split_format,
)
from tabweave.functions.normal import with_normal_cdf, with_normal_quantile
from tabweave.functions.numeric import clip, is_finite, round_places
from tabweave.functions.providers import generate_text
from tabweave.operators.sketches import cell_number
from tests.support import ks_distance_to_uniform, normal_cdf

NAN, INF = math.nan, math.inf


def create_single_column_df(spark, values, data_type="double"):
    return spark.createDataFrame([(value,) for value in values], f"x {data_type}")


def evaluate(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_normal_quantile(spark):
    probs = [1e-300, 1e-12, 1e-5, 0.074, 0.076, 0.5, 0.9, 1 - 1e-13]
    scores = evaluate(
        with_normal_quantile(
            create_single_column_df(spark, [*probs, None]), col("x"), "z"
        ),
        "z",
    )
    assert scores[:-1] == pytest.approx(
        [NormalDist().inv_cdf(prob) for prob in probs], rel=1e-13
    )
    assert scores[-1] is None


def test_normal_cdf(spark):
    scores = [-INF, -50.0, -7.5, -1.0, 0.0, 0.3, 9.0, 1e300]
    probs = evaluate(
        with_normal_cdf(create_single_column_df(spark, [*scores, None]), ["x"]), "x"
    )
    assert probs[:-1] == pytest.approx(normal_cdf(scores), abs=1e-15)
    assert probs[4] == 0.5 and probs[-1] is None


@pytest.mark.parametrize("places", [-1, 0, 2])
def test_rounding_matches_numpy(spark, places):
    values = [2.345, 2.675, 0.5, 1.5, -2.5, 25.0, 1e15]
    assert evaluate(
        create_single_column_df(spark, values), round_places(col("x"), places)
    ) == list(np.round(values, places))


def test_is_finite_and_clip(spark):
    assert (
        evaluate(
            create_single_column_df(spark, [0.0, None, NAN, INF, -INF]),
            is_finite(col("x")),
        )
        == [True] + [False] * 4
    )
    assert evaluate(
        create_single_column_df(spark, [-9.0, 0.5, 9.0, None]),
        clip(col("x"), -6.0, 6.0),
    ) == [-6.0, 0.5, 6.0, None]


@pytest.mark.parametrize(
    "layout",
    [
        "%Y/%m/%d %H:%M",
        "%d.%m.%Y",
        "%Y%m%dT%H%M%S",
        "%Y年%m月",
        "%d %B %Y, %I:%M %p",
        "%Y-%j 'at' 100%%",
    ],
)
def test_datetime_parsing_and_formatting_match_python(spark, layout):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 5),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 2, 29, 12),
    ]
    texts = [ts.strftime(layout) for ts in timestamps]
    df = create_single_column_df(spark, texts, "string").withColumn(
        "seconds", parse_epoch_seconds("x", layout)
    )
    expected = [
        datetime.strptime(text, layout).replace(tzinfo=timezone.utc).timestamp()
        for text in texts
    ]
    assert evaluate(df, "seconds") == expected
    assert evaluate(df, format_epoch_seconds("seconds", layout)) == texts


def test_invalid_datetime_strings_parse_to_null(spark):
    # Synthetic examples of invalid dates.
    texts = [
        None,
        "",
        "2023-02-29",
        "2024-13-01",
        "2024-00-10",
        "2024-1-01",
        "2024-01-01 ",
        "2024/01/01",
        "２024-01-01",
    ]
    assert set(
        evaluate(
            create_single_column_df(spark, texts, "string"),
            parse_epoch_seconds("x", "%Y-%m-%d"),
        )
    ) == {None}


@pytest.mark.parametrize("layout", ["%Q", "%Y%"])
def test_unknown_format_codes_are_rejected(layout):
    with pytest.raises(ValueError, match="unknown codes"):
        split_format(layout)


@pytest.mark.parametrize(
    ("value", "kind", "seconds"),
    [
        (date(1969, 12, 31), "date", -86400),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000), "timestamp_ntz", -1),
        (datetime(1970, 1, 1, 0, 0, 1, 999_999, timezone.utc), "timestamp", 1),
    ],
)
def test_dates_and_timestamps_floor_to_epoch_seconds(spark, value, kind, seconds):
    df = create_single_column_df(spark, [value], kind)
    assert evaluate(df, to_epoch_seconds("x", df.schema["x"].dataType)) == [seconds]


@pytest.mark.parametrize("n_edges", [0, 1, 4, 7])
def test_cell_number_matches_searchsorted(spark, n_edges):
    edges = np.arange(n_edges) // 2 * 2.0
    values = [step / 2 for step in range(-2, 16)]
    bin_indices = evaluate(
        create_single_column_df(spark, [*values, None]), cell_number(col("x"), edges)
    )
    assert bin_indices == [*np.searchsorted(edges, values, "right"), None]


def test_is_finite_vector_requires_exact_length_and_finite_values(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INF],
        [-INF, 1.0],
        [1.0] * 3,
    ]
    is_valid = evaluate(
        create_single_column_df(
            spark, [[0.0, -1e308], *invalid_vectors], "array<double>"
        ),
        vectors.is_finite_vector(col("x"), 2),
    )
    assert is_valid == [True] + [False] * len(invalid_vectors)


def test_softmax_is_numerically_stable_and_argmax_returns_first_tie(spark):
    df = create_single_column_df(spark, [[-5000.0, 5000.0, 5000.0]], "array<double>")
    assert evaluate(df, vectors.softmax(col("x"))) == [pytest.approx([0, 0.5, 0.5])]
    assert evaluate(df, vectors.log_softmax(col("x")))[0][0] == pytest.approx(
        -10000 - math.log(2)
    )
    assert evaluate(df, vectors.argmax(col("x"))) == [1]


def test_one_hot(spark):
    encoded = evaluate(
        create_single_column_df(spark, [0, 2, None], "int"),
        vectors.one_hot(col("x"), 3),
    )
    assert encoded == [[1, 0, 0], [0, 0, 1], [0, 0, 0]]


def test_random_draws_depend_only_on_seed_and_key(spark):
    def sample_uniform(seed, n_partitions):
        return evaluate(
            spark.range(0, 4000, 1, n_partitions),
            draws.uniform(draws.row_seed(seed, "test", "id")),
        )

    assert (
        sample_uniform(1, 1) == sample_uniform(1, 7)
        and ks_distance_to_uniform(sample_uniform(1, 1)) < 0.03
    )
    assert abs(np.corrcoef(sample_uniform(1, 1), sample_uniform(2, 1))[0, 1]) < 0.06


def test_normal_matrix_is_independent_of_batching():
    row_seeds = np.arange(-5000, 5000)
    noise = draws.normal_matrix(row_seeds, 5)
    np.testing.assert_array_equal(
        draws.normal_matrix(row_seeds[77:80], 5), noise[77:80]
    )
    np.testing.assert_allclose(np.cov(noise.T), np.eye(5), atol=0.05)
    assert ks_distance_to_uniform(normal_cdf(noise.ravel())) < 0.01


def test_custom_provider_rngs_are_seeded_per_row(spark):
    class ProviderWithRngs:
        def __init__(self):
            self.helpers = {
                "plain": random.Random(1),
                "numpy": np.random.default_rng(1),
            }

        def plain(self):
            return self.helpers["plain"].random()

        def numpy(self):
            return self.helpers["numpy"].random()

    class SeedableProvider:
        def seed_instance(self, seed):
            self.seed = seed

        def __call__(self):
            return self.seed

    closure_rng = random.Random(2)
    providers = [
        ProviderWithRngs().plain,
        ProviderWithRngs().numpy,
        SeedableProvider(),
        lambda: closure_rng.random(),
        lambda: np.random.rand(),
    ]
    columns = [
        generate_text(draws.row_seed(0, "test", "id"), provider)
        for provider in providers
    ]
    single_partition_rows, multi_partition_rows = (
        spark.range(0, 400, 1, n).select(*columns).collect() for n in (1, 4)
    )
    assert single_partition_rows == multi_partition_rows and [
        len(set(texts)) for texts in zip(*multi_partition_rows)
    ] == [400] * len(providers)


def test_two_digit_years_and_weekday_names(spark):
    texts = [
        "Wed 01/01/69",
        "Mon 31/12/68",
        "tue 29/02/00",
        "Wed 29/02/01",
        "Xyz 01/01/69",
        "Wed 01/01/1969",
    ]
    seconds = evaluate(
        create_single_column_df(spark, texts, "string"),
        parse_epoch_seconds("x", "%a %d/%m/%y"),
    )
    assert seconds == [-365 * 86400, 36159 * 86400, 11016 * 86400, None, None, None]
    formatted = evaluate(
        create_single_column_df(spark, seconds[:3], "bigint"),
        format_epoch_seconds("x", "%A %a %y"),
    )
    assert formatted == ["Wednesday Wed 69", "Monday Mon 68", "Tuesday Tue 00"]


def test_providers_receive_arguments_and_are_deterministic(spark):
    def custom_provider(prefix):
        return f"{prefix}{random.random()}"

    row_seed = draws.row_seed(0, "test", "id")
    codes = generate_text(row_seed, "pattern", {"text": "N-#?"})
    assert all(evaluate(spark.range(50), regexp_like(codes, lit("^N-[0-9][A-Z]$"))))
    first, second = (
        evaluate(
            spark.range(0, 50, 1, n),
            generate_text(row_seed, custom_provider, {"prefix": "p"}),
        )
        for n in (1, 3)
    )
    assert first == second and len(set(first)) == 50 and first[0].startswith("p0.")
    with pytest.raises(ValueError, match="unknown provider"):
        generate_text(row_seed, "no such provider")

"""Streaming jobs that apply or update a model. Input rows are deduplicated by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabweave.operators.cleaning import parse_complete_rows, is_complete
from tabweave.operators.incremental import StoredMargins
from tabweave.operators.intervals import ValueIntervals
from tabweave.operators.margins import Margins
from tabweave.sources.commits import CommitLog
from tabweave.spec import TableSpec
from tabweave.streaming.runner import start_stream, deduplicate_stream
from tabweave.synthesizers import Synthesizer
from tabweave.synthesizers.serving import validate_requests, serve_requests
from tabweave.workspace import run_concurrently


class EncodingStream:
    """Appends each row's scores and codes to ``encoded``, and each incomplete row to ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        key: str,
        model: StoredMargins,
    ) -> None:
        self.folder = folder
        self.spec = spec
        self.key = key
        self.model = model
        self.encoded = CommitLog(spark, f"{folder}/encoded")
        self.quarantine = CommitLog(spark, f"{folder}/quarantine")

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Load and index the stored model, then start or resume the query on ``stream_df``."""
        margins = self.model.margins()
        intervals = ValueIntervals(margins)
        level_margins = Margins(
            margins.table.part(lambda df: df.filter("level_text IS NOT NULL")),
            margins.spec,
        )

        def encode_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_complete_row = is_complete(batch_df, self.spec)
            values_df = margins.spec.model_values(
                batch_df.filter(is_complete_row), [self.key]
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.quarantine.commit(
                    batch_id, batch_df.filter(~is_complete_row)
                ),
                lambda: self.encoded.commit(
                    batch_id, level_margins.codes(intervals.transform(values_df))
                ),
            )

        return start_stream(
            deduplicate_stream(stream_df, self.key), encode_batch, self.folder
        )


class CountingStream:
    """Incrementally updates the marginal distributions in ``model`` from a stream of real rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        key: str,
        fields: TableSpec,
    ) -> None:
        self.folder = folder
        self.spec = spec
        self.key = key
        self.model = StoredMargins(spark, f"{folder}/margins", fields)

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start or resume the query on ``stream_df``."""
        values_df = self.model.spec.model_values(
            parse_complete_rows(stream_df, self.spec), [self.key]
        )
        return start_stream(
            deduplicate_stream(values_df, self.key),
            lambda df, batch_id: self.model.merge(batch_id, df),
            self.folder,
        )


class RequestStream:
    """Serves generation requests, writing rows to ``generated`` and requests to ``served`` or ``quarantine``."""

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, seed: int
    ) -> None:
        self.folder = folder
        self.model_path = model_path
        self.seed = seed
        self.generated = CommitLog(spark, f"{folder}/generated")
        self.served = CommitLog(spark, f"{folder}/served")
        self.quarantine = CommitLog(spark, f"{folder}/quarantine")

    def start(self, requests_df: DataFrame) -> StreamingQuery:
        """Load the saved model, then start or resume the query on ``requests_df``."""
        model = Synthesizer.load(requests_df.sparkSession, self.model_path)

        def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.generated.commit(
                    batch_id, serve_requests(batch_df, model, self.seed)
                ),
                lambda: self.quarantine.commit(
                    batch_id, batch_df.filter("status != 'served'")
                ),
            )
            self.served.commit(batch_id, batch_df.filter("status = 'served'"))

        return start_stream(
            validate_requests(deduplicate_stream(requests_df, "request_id"), model),
            serve_batch,
            self.folder,
        )

"""Streaming job that serves scoring requests."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelyard.functions.expressions import timestamp_ntz_literal
from modelyard.models import registry, serving
from modelyard.models.scoring import ModelSet
from modelyard.sources.requests import deduplicate_requests, parse_requests
from modelyard.sources.warehouse import Warehouse
from modelyard.streaming.landing import for_each_batch


def promote_staged_models(tables: Warehouse, promote_at: str) -> None:
    """Promote staged models to production, once per scheduled ``promote_at`` time."""
    versions_table = tables.table("model_versions")
    if not versions_table.has(f"promoted {promote_at}"):
        versions_table.replace(
            registry.promote_staging(versions_table.read()), f"promoted {promote_at}"
        )


def answer_requests(
    tables: Warehouse,
    requests: DataFrame,
    endpoints: Sequence[str] = (),
    promote_at: str | None = None,
) -> DataStreamWriter:
    """Write exactly one row to ``answers`` per request, even for late or duplicate requests.

    Models are reloaded before a batch if the model table or champion registry has changed, so a
    promotion takes effect without a restart and does not alter earlier responses. If ``promote_at``
    is set, staged models are promoted on the first request received at or after that time.
    Earlier requests are scored with the pre-promotion models, even if they arrive late.
    """
    answers_table = tables.table("answers")

    @functools.lru_cache(maxsize=2)
    def load_models(before: str | None, *_cache_keys: tuple) -> ModelSet:
        return serving.load_serving_models(tables, before)

    def score_and_write(batch_df: DataFrame, before: str | None = None) -> None:
        models = load_models(
            before, *map(tables.edition, ("model_versions", "best_model_data"))
        )
        scored_df = serving.answer(parse_requests(batch_df, *endpoints), models)
        answers_table.append_absent(
            deduplicate_requests(scored_df.select(*answers_table.read().columns)),
            ["request_id"],
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if promote_at is None:
            score_and_write(batch_df)
            return
        after_cutover = F.col("received_at") >= timestamp_ntz_literal(promote_at)
        all_after, any_after = batch_df.agg(
            F.bool_and(after_cutover), F.bool_or(after_cutover)
        ).first()
        if not all_after:
            score_and_write(
                batch_df.where(~after_cutover), before=f"promoted {promote_at}"
            )
        if any_after:
            promote_staged_models(tables, promote_at)
            score_and_write(batch_df.where(after_cutover))

    return for_each_batch(
        tables, "-".join(["answer_requests", *endpoints]), requests, process_batch
    )

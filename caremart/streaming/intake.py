"""Streaming ingestion of intake forms."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caremart.jobs.intake import FormKind, enter_forms
from caremart.sources.database import Database
from caremart.streaming.feeds import maintain


def start_intake(
    forms: DataFrame, operational: Database, kind: FormKind, every: str | None = None
) -> StreamingQuery:
    """Run the batch intake job on each micro-batch of a stream of forms.

    The stored tables are the only state: duplicate keys are detected against existing rows,
    regardless of age. As long as micro-batches arrive in ascending `seq` order, decisions and
    keys match those of a single batch run.
    """
    ingest_batch = partial(enter_forms, kind=kind)
    return maintain(forms, operational, f"{kind.name}_intake", ingest_batch, every)

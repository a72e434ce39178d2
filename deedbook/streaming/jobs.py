"""Start a streaming job by name, reading Parquet files from a landing directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deedbook.schema.books import BOOKS
from deedbook.schema.feed import FEED
from deedbook.schema.model import Table
from deedbook.sources.books import Source, open_books
from deedbook.streaming import books, feed
from deedbook.streaming.tables import read_stream


class StreamSpec(NamedTuple):
    """A streaming job, its input tables, and whether it joins to the static books or only reads their lookup codes."""

    job: Callable[..., DataStreamWriter]
    arriving: list[Table]
    needs_books: bool = False
    reads_codes: bool = False


STREAMS = {
    "staging_upsert": StreamSpec(feed.staging_upsert, [FEED]),
    "closed_volume": StreamSpec(feed.closed_volume, [FEED], reads_codes=True),
    "feed_quality": StreamSpec(feed.feed_quality, [FEED], reads_codes=True),
    "office_revenue": StreamSpec(
        books.office_revenue, [BOOKS["revenues"]], needs_books=True
    ),
    "deal_profit": StreamSpec(
        books.deal_profit, [BOOKS["deals"], BOOKS["revenues"], BOOKS["expenses"]]
    ),
    "open_house_turnout": StreamSpec(
        books.open_house_turnout, [BOOKS["open_house_attendees"]], needs_books=True
    ),
}


def start_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    target: str,
    *,
    fixed: Source | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream over the files in ``input_dir/<table>``, writing its tables to ``target``.

    ``fixed`` is the source of the static books for streams that need them; its lookup tables override the
    policy defaults. The stream stops after processing all available files, unless ``every`` sets a
    processing-time trigger interval, such as '1 minute'.
    """
    spec = STREAMS[name]
    if spec.needs_books and fixed is None:
        raise ValueError(f"the stream {name} needs fixed books to look its rows up in")
    input_streams = [
        read_stream(spark, table, f"{input_dir}/{table.name}")
        for table in spec.arriving
    ]
    uses_books = fixed is not None and (spec.needs_books or spec.reads_codes)
    job_kwargs = {"books": open_books(spark, fixed)} if uses_books else {}
    writer = spec.job(*input_streams, target=target, **job_kwargs)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()

"""Load a feed into the warehouse.

A load upserts the feed's lines into staging and then merges *all* of staging into the warehouse tables.
It inserts and updates but never deletes, and it is idempotent.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.concurrency import LazyTables, run_concurrently
from deedbook.operators.buckets import Buckets, bucket_by_key
from deedbook.operators.merge import is_update, upsert
from deedbook.plans import dimensions, facts, resolve, roster, staging
from deedbook.plans.history import History
from deedbook.plans.lookups import LOOKUPS, build_missing_code_rows
from deedbook.plans.proposal import MergeCandidates, deduplicate_by_natural_key
from deedbook.plans.resolve import UNRESOLVED_ROWS
from deedbook.plans.staging import REJECTED_LINES
from deedbook.schema.feed import FEED, STAGING
from deedbook.schema.warehouse import STAGES, WAREHOUSE
from deedbook.sources.books import Source, is_csv_feed, open_feed
from deedbook.sources.scratch import materialize
from deedbook.sources.warehouse import RESERVED_IDS, Warehouse

log = logging.getLogger(__name__)

# Maps each table loaded from staging to the function that builds its merge candidates, followed by its inputs.
# "keys of <table>" has one row per natural key that the feed can reference, with its id.
# "buckets" is not a table: it holds the number of buckets this load uses for its records.
_CANDIDATE_BUILDERS = {
    "zip_codes": (dimensions.zip_codes, STAGING.name, "keys of cities"),
    "neighborhoods": (dimensions.neighborhoods, STAGING.name, "keys of cities"),
    "offices": (dimensions.offices, "office_sightings", "zip_codes"),
    "schools": (dimensions.schools, "keys of school_districts", "zip_codes"),
    "agents": (dimensions.agents, "agent_sightings", "keys of offices"),
    "clients": (dimensions.clients, "client_sightings", "keys of agents", "buckets"),
    "client_agent_assignments": (
        dimensions.assignments,
        "client_records",
        "keys of service_types",
        "keys of clients",
        "agents",
        "buckets",
    ),
    "properties": (facts.properties, "resolved_records"),
    "property_features": (facts.property_features, "named_homes"),
    "property_school_proximity": (facts.school_links, "named_homes", "schools"),
    "listings": (facts.listings, "home_records"),
    "appointments": (facts.appointments, "listing_records"),
    "open_houses": (facts.open_houses, "open_house_records"),
    "open_house_attendees": (
        facts.attendees,
        "open_house_records",
        "keys of open_houses",
        "roster",
        "buckets",
    ),
    "transactions": (facts.transactions, "closed_records"),
    "transaction_participants": (facts.participants, "deal_records"),
    "revenues": (facts.revenues, "deal_records"),
    "expenses": (facts.expenses, "deal_records", "keys of expense_categories"),
}

# The same mapping for intermediate results that several tables share or that can be computed ahead of their table.
_INTERMEDIATES = {
    "office_sightings": (dimensions.office_sightings, STAGING.name, "keys of cities"),
    "agent_sightings": (dimensions.agent_sightings, STAGING.name, "buckets"),
    "client_records": (dimensions.client_records, STAGING.name, "buckets"),
    "client_sightings": (
        dimensions.client_sightings,
        "client_records",
        "agent_sightings",
        "keys of agents",
        "buckets",
    ),
    "roster": (roster.client_roster, "clients"),
    "named_neighborhoods": (resolve.named_neighborhoods, "neighborhoods", "cities"),
    "looked_up": (
        resolve.look_up,
        "numbered",
        "named_neighborhoods",
        "zip_codes",
        "keys of property_types",
        "keys of service_types",
        "keys of agents",
        "roster",
        "buckets",
    ),
    "resolved_records": (resolve.resolved_records, "looked_up"),
    "home_records": (
        resolve.home_records,
        "resolved_records",
        "keys of properties",
        "buckets",
    ),
    "named_homes": (resolve.named_homes, "home_records", "buckets"),
    "listing_records": (
        resolve.listing_records,
        "home_records",
        "keys of listings",
        "roster",
        "buckets",
    ),
    "open_house_records": (resolve.open_house_records, "listing_records", "buckets"),
    "closed_records": (resolve.closed_records, "listing_records"),
    "deal_records": (
        resolve.deal_records,
        "closed_records",
        "keys of transactions",
        "buckets",
    ),
}

# Tables large enough to use a bucketed merge.
_LARGE_TABLES = {"clients", "client_agent_assignments", *STAGES["facts"]}

_VALIDATED_LINES = "checked_lines"
_QUARANTINE_TABLES = {"staging": [REJECTED_LINES], "facts": [UNRESOLVED_ROWS]}


class Load(LazyTables):
    """The lazily computed, uncommitted tables of ``target`` after loading ``feed``.

    Accessing a table merges and writes only that table and its dependencies. For a table with update columns,
    "matches of <table>" pairs the incoming rows with the existing ones without writing to the target.

    Existing rows are read from ``history`` if given, otherwise from the target.
    If the requested tables need only a few staging columns, list them in ``stage_only``; staging is
    then a column-pruned intermediate result and isn't written to the target.
    """

    def __init__(
        self,
        target: Warehouse,
        feed: Source,
        *,
        history: History | Warehouse | None = None,
        strict: bool = False,
        stage_only: Sequence[str] = (),
    ):
        steps = {
            FEED.name: lambda: open_feed(self.spark, feed),
            _VALIDATED_LINES: self._check,
            STAGING.name: self._stage,
            "numbered": self._number,
            "buckets": lambda: Buckets.holding(self.spark, self[STAGING.name].count()),
            REJECTED_LINES: lambda: staging.quarantine_lines(
                target, self[_VALIDATED_LINES]
            ),
            UNRESOLVED_ROWS: self._quarantine_unresolved,
            **{name: partial(self._seed, name) for name in LOOKUPS},
            **{
                name: partial(
                    self._upsert if name in facts.UPDATE_COLUMNS else self._insert, name
                )
                for name in _CANDIDATE_BUILDERS
            },
            **{
                f"matches of {name}": partial(self._match, name)
                for name in facts.UPDATE_COLUMNS
            },
            **{f"keys of {name}": partial(self._keys, name) for name in WAREHOUSE},
            **{
                name: partial(self._apply, *step)
                for name, step in _INTERMEDIATES.items()
            },
        }
        super().__init__(target.spark, steps, lambda name: steps[name]())
        self.target = target
        self._feed = feed
        self._in_place = history is None
        self._stored = target.snapshot() if history is None else history
        self._strict = strict
        self._stage_only = stage_only

    def highest_stored_id(self, name: str) -> int:
        """Return the table's id high-water mark. This load assigns new ids above it."""
        return self._stored.highest_ids([name])[name]

    def fingerprint(self) -> str:
        """Return the feed's line count and checksum, without validating or materializing the lines."""
        checksum = F.sum(
            F.xxhash64(F.to_json(F.struct(FEED.columns))).cast("decimal(28, 0)")
        )
        return "{} lines with checksum {}".format(
            *self[FEED.name].agg(F.count("*"), checksum).first()
        )

    def _apply(self, step: Callable, *input_names: str) -> DataFrame | MergeCandidates:
        return step(*self.together(*input_names))

    def _check(self) -> DataFrame:
        return materialize(
            staging.drop_parsed_text(
                staging.read_validated_feed(self.spark, self._feed, self[FEED.name])
            )
        )

    def _stage(self) -> DataFrame:
        validated_df = self[_VALIDATED_LINES]
        if self._strict:
            lines_df = staging.get_committed_lines(
                validated_df, materialize(staging.get_delivery_statuses(validated_df))
            )
        else:
            lines_df = staging.get_valid_lines(validated_df)
        if self._stage_only and self._strict:
            return materialize(staging.get_latest_by_delivery(lines_df))
        if self._stage_only:
            return materialize(staging.staged_rows(validated_df, self._stage_only))
        # Line ids generated by the CSV reader aren't comparable with those of streamed lines.
        existing_df = self._stored[STAGING.name]
        use_line_ids = not is_csv_feed(self.spark, self._feed)
        return staging.upsert_and_rewrite_staging(
            self.target,
            lines_df,
            existing_df,
            by_delivery=self._strict,
            line_ids=use_line_ids,
        )

    def _number(self) -> DataFrame:
        staged_df = self[STAGING.name]
        is_clustered = (
            not self._stage_only and self.target.clustered_by(STAGING.name) == "raw_id"
        )
        return resolve.with_row_numbers(staged_df, is_clustered=is_clustered)

    def _quarantine_unresolved(self) -> DataFrame:
        return self.target.replace(
            UNRESOLVED_ROWS,
            self._apply(resolve.unresolved_rows, "looked_up", STAGING.name),
        )

    def _seed(self, name: str) -> DataFrame:
        missing_df = build_missing_code_rows(
            name, self._stored[name], self, self.highest_stored_id(name)
        )
        if missing_df is not None:
            return self._add(name, missing_df)
        return (
            self.target[name]
            if self._in_place
            else self.target.replace(name, self._stored[name])
        )

    def _propose(self, name: str) -> tuple[MergeCandidates, DataFrame, int]:
        """Return a table's merge candidates, existing rows and id high-water mark."""
        build_candidates = partial(self._apply, *_CANDIDATE_BUILDERS[name])
        get_max_id = partial(self.highest_stored_id, name)
        candidates, existing_df, max_id = run_concurrently(
            self.spark, [build_candidates, lambda: self._stored[name], get_max_id]
        )
        return (
            (
                replace(candidates, buckets=self["buckets"])
                if name in _LARGE_TABLES
                else candidates
            ),
            existing_df,
            max_id,
        )

    def _add(self, name: str, new_df: DataFrame) -> DataFrame:
        return self.target.append(
            name, new_df if self._in_place else self._stored[name].unionByName(new_df)
        )

    def _insert(self, name: str) -> DataFrame:
        candidates, existing_df, max_id = self._propose(name)
        return self._add(
            name,
            _sort_partitions_by_id(
                candidates.inserted(WAREHOUSE[name], existing_df, max_id)
            ),
        )

    def _match(self, name: str) -> DataFrame:
        candidates, existing_df, max_id = self._propose(name)
        return materialize(
            _sort_partitions_by_id(
                candidates.matched(WAREHOUSE[name], existing_df, max_id)
            )
        )

    def _upsert(self, name: str) -> DataFrame:
        """Insert new rows and update existing ones, rewriting only the files with changed values."""
        table = WAREHOUSE[name]
        update_columns = facts.UPDATE_COLUMNS[name]
        if name not in self._stored:
            candidates, _, max_id = self._propose(name)
            return self.target.replace(
                name,
                _sort_partitions_by_id(
                    table.conform(candidates.reduced(table, max_id))
                ),
            )
        matched_df = self[f"matches of {name}"]

        def merge(existing_df: DataFrame) -> DataFrame:
            return upsert(
                bucket_by_key(existing_df, [table.primary_key]),
                matched_df,
                update_columns,
            )

        if not self._in_place:
            return self.target.replace(name, merge(self._stored[name]))
        if matched_df.where(F.isnull("stored") | is_update(update_columns)).isEmpty():
            return self.target[name]
        return self.target.merge(
            name,
            matched_df.where(is_update(update_columns)).select(
                f"stored.{table.primary_key}"
            ),
            merge,
        )

    def _keys(self, name: str) -> DataFrame:
        if name not in facts.UPDATE_COLUMNS:
            return deduplicate_by_natural_key(name, self[name])
        if name not in self._stored:
            return self[name]
        # The matches scale with the feed's keys rather than the history, and are available before the table is written.
        primary_key = WAREHOUSE[name].primary_key
        return self[f"matches of {name}"].where(
            F.isnull("stored") | (F.col(f"stored.{primary_key}") == F.col(primary_key))
        )


def _sort_partitions_by_id(df: DataFrame) -> DataFrame:
    """Sort each partition by the first column, so that ids and most foreign keys compress to a few bits each."""
    return df.sortWithinPartitions(df.columns[0])


def create_warehouse(
    spark: SparkSession,
    folder: str | None = None,
    history: Source | None = None,
    *,
    partial_history: bool = False,
) -> Warehouse:
    """Create the 25 typed tables in a new folder, either empty or populated from the books in ``history``.

    All eleven books are required unless ``partial_history`` is set. The tables' keys, defaults and
    delete rules are saved in the commit metadata, for readers that don't use this library.
    """
    warehouse = Warehouse.create(spark, folder)
    reserved_ids = {}
    if history is None:
        warehouse.replace_all(
            {name: table.empty(spark) for name, table in WAREHOUSE.items()}
        )
    else:
        tables = History(spark, history, partial=partial_history)
        reserved_ids, _ = run_concurrently(
            spark, [tables.reserved_ids, partial(warehouse.replace_all, tables)]
        )
    warehouse.commit(
        declarations=[table.describe() for table in WAREHOUSE.values()],
        **{RESERVED_IDS: reserved_ids},
    )
    return warehouse


def load_feed(
    spark: SparkSession,
    feed: Source,
    warehouse: str | Warehouse | None = None,
    *,
    reset: bool = False,
    strict: bool = False,
    load_id: str | None = None,
) -> Warehouse:
    """Merge a feed into a warehouse folder, committing five stages in order.

    Invalid lines are quarantined in ``rejected_lines`` and rows that fail a lookup in ``unresolved_rows``;
    neither fails the load. With ``strict``, one invalid line excludes its entire delivery from staging.

    ``reset`` first truncates every table and restarts the ids. It is committed together with the
    first stage, so an unreadable feed leaves the warehouse unchanged.

    After a failure, rerun the load. Give both attempts the same ``load_id`` to skip the stages that
    were already committed. Reusing it with a different feed or options raises ``ValueError``.
    """
    target = (
        warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    )
    is_resuming = load_id is not None and target.notes.get("load_id") == load_id
    completed_stages = list(target.notes["stages"]) if is_resuming else []
    if reset and not is_resuming:
        target.clear()

    load = Load(target.snapshot(), feed, strict=strict)
    request = (
        None
        if load_id is None
        else {"feed": load.fingerprint(), "reset": reset, "strict": strict}
    )
    if is_resuming and request != target.notes["request"]:
        raise ValueError(
            f"the load {load_id} was {target.notes['request']}, but this is {request}; give it a new id"
        )
    load.provide(
        {name: target[name] for stage in completed_stages for name in STAGES[stage]}
    )
    pending_stages = {
        stage: [*tables, *_QUARANTINE_TABLES.get(stage, [])]
        for stage, tables in STAGES.items()
        if stage not in completed_stages
    }

    def commit_in_order() -> None:
        for stage, tables in pending_stages.items():
            load.together(*tables)
            completed_stages.append(stage)
            target.adopt(load.target, tables)
            target.commit(
                load_id=load_id, request=request, stages=list(completed_stages)
            )
            log.info(
                "committed stage %s as version %d of %s",
                stage,
                target.version,
                target.root,
            )

    # Only the commits are sequential. Each table starts as soon as its own inputs are written.
    run_concurrently(
        spark,
        [
            commit_in_order,
            *(partial(load.together, *tables) for tables in pending_stages.values()),
        ],
    )
    return target

"""Submit independent Spark jobs concurrently, so that small tables don't leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run the actions on threads that inherit the caller's job group, and return their results.

    The first exception is raised only after every action has finished, so no writes are left in progress.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(action) for action in thread_targets]
    return [future.result() for future in futures]


class LazyTables(Mapping[str, DataFrame]):
    """A thread-safe mapping of table names to DataFrames, each built once on first access."""

    def __init__(
        self,
        spark: SparkSession,
        names: Iterable[str],
        factory: Callable[[str], DataFrame],
    ):
        self.spark = spark
        self._names = tuple(names)
        self._make = factory
        self._made: dict[str, Future] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        future = Future()
        if self._made.setdefault(name, future) is future:
            try:
                future.set_result(self._make(name))
            except BaseException as error:
                future.set_exception(error)
        return self._made[name].result()

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def together(self, *names: str) -> list[DataFrame]:
        """Return the named tables, building any missing ones concurrently."""
        return run_concurrently(
            self.spark, [partial(self.__getitem__, name) for name in names]
        )

    def provide(self, tables: Mapping[str, DataFrame]) -> None:
        """Register prebuilt DataFrames, bypassing the factory."""
        for name, df in tables.items():
            self._made[name] = Future()
            self._made[name].set_result(df)

"""How a table's rows are spread over folders and files."""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


class WriteDistribution(Enum):
    """How rows are dealt out to the tasks that write them."""

    # One shuffle into evenly sized files. A hot month or route is split over many tasks.
    REBALANCE = auto()
    # One file per partition, for partitions that stay small however the network grows.
    FILE_PER_PARTITION = auto()
    # No shuffle, for rows that a scan or an aggregation has spread well already.
    AS_THEY_COME = auto()


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and clustering.

    partition_by: date or integer column that names the folders.
    derived_from: SQL expression for that column, where the rows do not bring it.
    cluster_by: sort order inside each file, so that filters on it skip most pages.
    """

    partition_by: str | None = None
    derived_from: str | None = None
    cluster_by: tuple[str, ...] = ()
    spread: WriteDistribution = WriteDistribution.REBALANCE

    def with_partition(self, rows: DataFrame) -> DataFrame:
        """Rows with their partition column."""
        if self.derived_from is None:
            return rows
        return rows.withColumn(self.partition_by, expr(self.derived_from))

    def without_derived(self, stored: DataFrame) -> DataFrame:
        """Stored rows without the column that `with_partition` added, if it added one."""
        return stored if self.derived_from is None else stored.drop(self.partition_by)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rows distributed and sorted for writing."""
        if self.partition_by is None:
            return rows
        rows = self.with_partition(rows)
        if self.spread is WriteDistribution.REBALANCE:
            rows = rows.hint("rebalance", self.partition_by, *self.cluster_by[:1])
        elif self.spread is WriteDistribution.FILE_PER_PARTITION:
            tasks = rows.sparkSession.sparkContext.defaultParallelism
            rows = rows.repartition(tasks, self.partition_by)
        return self.sort(rows)

    def sort(self, rows: DataFrame) -> DataFrame:
        """Each task's rows in the order of the files."""
        order = [
            name for name in (self.partition_by, *self.cluster_by) if name is not None
        ]
        return rows.sortWithinPartitions(*order) if order else rows

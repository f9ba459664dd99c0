"""Track a consumer's offset in the ingestion log so downstream tables can be updated incrementally by partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.lake.journal import last_load_no
from barhouse.lake.layouts import INGESTION_LOG, Layout
from barhouse.lake.state import StateFile
from barhouse.lake.table import Lake


class LogCursor:
    """The offset of one ``consumer`` in a table's ingestion log.

    ``position`` is the last processed load, or None if the consumer has never run. ``head`` is the table's latest load
    when the cursor was opened. The offset is committed only after processing, so a failed run can simply be retried.
    """

    def __init__(self, lake: Lake, source_layout: Layout, consumer: str):
        self._lake, self._followed = lake, source_layout
        self._state = StateFile(
            lake.spark, lake.location(f"meta/ingestion/cursors/{consumer}.json")
        )
        self.position: int | None = self._state.read().get("load_no")
        self.head = last_load_no(lake, source_layout.name)

    @property
    def is_current(self) -> bool:
        return self.position == self.head

    def pending(self) -> DataFrame:
        """Return log entries for changes after ``position`` and up to ``head``, with their partition columns."""
        name = self._followed.name
        log_df = (
            self._lake.table(INGESTION_LOG)
            .read({"table_name": [name]})
            .filter(F.col("table_name") == name)
        )
        pending_df = log_df.filter(
            f"changed AND load_no > {self.position or 0} AND load_no <= {self.head}"
        )
        return pending_df.withColumns(self._followed.partition_values())

    def advance(self) -> None:
        """Commit ``head`` as the last processed load."""
        self._state.write(load_no=self.head)
        self.position = self.head

"""Load configuration for a single table."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rule:
    """Configuration for copying the source named ``source`` into the target named ``target``.

    :param key: an integer source column used as the cursor, sort key and shard key.
    :param priority: rules with lower values start first.
    :param shards: rows are split by key modulo this number; each shard runs as a separate job.
    :param truncate: truncate the target first. Otherwise resume from the cursors of earlier stages.
    :param condition: a Spark SQL filter applied to source rows before conversion.
    :param batch_size: rows per commit for each shard; None copies each shard in one batch.
    :param start_after: the initial cursor of a shard with no history. With None every key is
        copied, including zero and negative keys, and a null key fails the load instead of being
        skipped.
    :param ordered: also sort each batch by key across files, so that later key range queries scan
        little data. This costs a shuffle.
    :param rows_per_file: split each ordered batch into files of exactly this many rows, except for
        the last file. This costs a second shuffle.
    :param quarantine: the name of a folder target that receives rows violating a constraint, with
        their raw values. It is never truncated. Without it, an invalid row fails its batch.
    :param reason_column: the quarantine column that holds the name of the violated constraint. The
        source must not have a column with this name.
    """

    source: str
    target: str
    key: str | None = None
    priority: float = 1
    shards: int = 1
    truncate: bool = True
    condition: str | None = None
    batch_size: int | None = None
    start_after: int | None = 0
    ordered: bool = False
    quarantine: str | None = None
    reason_column: str = "reason"
    rows_per_file: int | None = None

    @property
    def problems(self) -> list[str]:
        """The validation errors that prevent the rule from running; empty if it is valid."""
        requires_key = self.shards > 1 or self.batch_size is not None or self.ordered
        checks = {
            "bad_shards": self.shards < 1,
            "bad_batch_size": self.batch_size is not None and self.batch_size < 1,
            "bad_file_size": self.rows_per_file is not None
            and (self.rows_per_file < 1 or not self.ordered),
            "needs_key": self.key is None and requires_key,
        }
        return [problem for problem, failed in checks.items() if failed]

    @property
    def runnable(self) -> Rule:
        """This rule, without sharding, batching or sorting if its only problem is a missing key."""
        if self.problems != ["needs_key"]:
            return self
        return replace(
            self, shards=1, batch_size=None, ordered=False, rows_per_file=None
        )

    @property
    def running_order(self) -> tuple:
        """A sort key that orders by priority, then by condition with unconditional rules last."""
        return self.priority, self.condition is None, self.condition or ""

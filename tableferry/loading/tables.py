"""Look up a migration's sources and targets by the names used in its rules."""

from __future__ import annotations

from typing import NamedTuple

from tableferry.errors import LoadError, UnknownTable
from tableferry.loading.fitting import TargetMapping
from tableferry.plans.rule import Rule
from tableferry.sources.base import Source
from tableferry.targets.base import Target
from tableferry.targets.folder import FolderTarget


class TableRegistry(NamedTuple):
    """Sources and targets by name. Names are case-sensitive and are resolved on every job run."""

    sources: dict[str, Source]
    targets: dict[str, Target]

    def source(self, name: str) -> Source:
        if name not in self.sources:
            raise UnknownTable(f"source {name!r} does not exist")
        return self.sources[name]

    def target(self, name: str) -> Target:
        if name not in self.targets or not self.targets[name].exists():
            raise UnknownTable(f"target {name!r} does not exist")
        return self.targets[name]

    def folder_target(self, name: str) -> FolderTarget:
        target = self.target(name)
        if not isinstance(target, FolderTarget):
            raise LoadError(
                "bad_target", f"target {name!r} must be a folder for this purpose"
            )
        return target

    def quarantine(self, rule: Rule) -> FolderTarget | None:
        return None if rule.quarantine is None else self.folder_target(rule.quarantine)

    def fitting(self, rule: Rule, replaces_content: bool = False) -> TargetMapping:
        """Build a rule's source-to-target mapping, including its foreign key parent tables."""
        target = self.target(rule.target)
        return TargetMapping(
            target,
            self.source(rule.source).conversions(target.spark),
            {parent: self.target(parent) for parent in target.parents},
            sets_aside=rule.quarantine is not None,
            replaces_content=replaces_content,
            reason_column=rule.reason_column,
        )

    def require_unreferenced(self, name: str) -> None:
        """Reject truncation if another target, even an empty one, has a foreign key to this one."""
        other_targets = (
            (child, target) for child, target in self.targets.items() if child != name
        )
        if children := [
            child for child, target in other_targets if name in target.parents
        ]:
            raise LoadError(
                "referenced", f"cannot empty a target that {children} refer to"
            )

"""A job's model promotion log: each run's metric and decision, used by later runs to look up the incumbent."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

from modelmill import storage


@dataclass(frozen=True)
class Decision:
    """The promotion decision for one run. `export_folder` is set if and only if the run was accepted."""

    run: str
    metric: str
    value: float | None
    incumbent_run: str | None
    incumbent_value: float | None
    model_folder: str
    export_folder: str | None


@dataclass(frozen=True)
class DecisionLog:
    """A log of one job's decisions, stored as numbered JSON documents."""

    entries: storage.VersionedFolder

    def record(self, decision: Decision) -> None:
        """Append a decision to the log."""
        storage.write_json(
            self.entries.spark,
            self.entries.path(self.entries.next_number()),
            asdict(decision),
        )

    def latest_first(self) -> Iterator[Decision]:
        """Yield all decisions, including rejections, from newest to oldest."""
        for version in reversed(self.entries.numbers()):
            yield Decision(
                **storage.read_json(self.entries.spark, self.entries.path(version))
            )

    def incumbent(self, metric: str | None = None) -> Decision | None:
        """Return the latest accepted run's decision, optionally filtered by `metric`, or None if there is none."""
        accepted = (
            decision
            for decision in self.latest_first()
            if decision.export_folder and metric in (None, decision.metric)
        )
        return next(accepted, None)

"""Referral program DataFrames derived directly from the sources, without writing any tables."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.operators.attribution import attribute_trials, referred_orders
from vouchline.operators.awards import filter_earned_awards, with_points
from vouchline.operators.eligibility import evaluate_trials
from vouchline.operators.subscriptions import enrich_versions, merge_versions
from vouchline.sources.inputs import Sources

# Run timestamps for jobs with the signature ``(spark, source_dir)``: the year-end runs for the
# program's first and second years.
EARLIER_RUN = datetime(2025, 1, 1, 5, tzinfo=UTC)
LATEST_RUN = datetime(2026, 1, 1, 5, tzinfo=UTC)


@dataclass(frozen=True)
class Program:
    """The results of an initial run over ``sources``. Each property builds a new lazy DataFrame."""

    sources: Sources
    rules: Rules = DEFAULT_RULES

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> Self:
        """Create a program from the tables in ``source_dir``, using the default rules."""
        return cls(Sources(spark, source_dir))

    def as_of(self, cutoff: datetime) -> Self:
        """Return a point-in-time view of the program as of ``cutoff``."""
        return replace(self, sources=self.sources.as_of(cutoff))

    @property
    def referred_orders(self) -> DataFrame:
        """All referred orders in the trial funnel, before deduplication by email."""
        return referred_orders(self.sources.orders, self.rules)

    @property
    def trials(self) -> DataFrame:
        """The first referred order for each email."""
        return attribute_trials(self.sources.orders, self.rules)

    @property
    def subscriptions(self) -> DataFrame:
        """The merged subscription versions, enriched with plan, email and eligibility."""
        return self._described(invoices=None)

    @property
    def billed_subscriptions(self) -> DataFrame:
        """The :attr:`subscriptions` with ``is_paid`` and ``first_paid`` columns added."""
        return self._described(self.sources.invoices)

    @property
    def verdicts(self) -> DataFrame:
        """The trials with their matched subscriptions and eligibility verdicts."""
        return evaluate_trials(self.trials, self.billed_subscriptions, self.rules)

    @property
    def priced_verdicts(self) -> DataFrame:
        """The verdicts with a ``points`` column, which is null if no points are earned."""
        return with_points(self.verdicts, self.sources.point_rules)

    @property
    def awards(self) -> DataFrame:
        """The verdicts that earn points."""
        return filter_earned_awards(self.verdicts, self.sources.point_rules)

    def _described(self, invoices: DataFrame | None) -> DataFrame:
        sources = self.sources
        versions = merge_versions(self.sources.history)
        return enrich_versions(
            versions,
            sources.items,
            sources.customers,
            sources.products,
            self.rules,
            invoices,
        )


def yearly_runs(sources: Sources) -> list[tuple[Sources, datetime]]:
    """Return ``(sources, run_at)`` for both year-end runs. The latest run applies no cutoff."""
    return [(sources.as_of(EARLIER_RUN), EARLIER_RUN), (sources, LATEST_RUN)]

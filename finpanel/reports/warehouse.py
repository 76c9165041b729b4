"""Fact and dimension tables, and the ``periods`` and ``latest`` views that reports build on."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from finpanel.operators.joins import lookup_join
from finpanel.operators.kpis import add_growth, add_ratios, company_periods
from finpanel.operators.periods import (
    filter_valid_periods,
    filter_latest_year,
    get_latest_years,
)
from finpanel.schemas import HEALTH_WEIGHTS
from finpanel.session import Store, pin, pin_as_table
from finpanel.sources.releases import Release
from finpanel.sources.tables import read_table

_LABEL_COLUMNS = ("id", "symbol", "fiscal_year", "year", "name", "sector")
_REPORT_METRICS = ("revenue", "gross_margin", "debt_to_equity", *HEALTH_WEIGHTS)


class Warehouse:
    """A ``financials`` fact table with KPIs and a ``companies`` dimension keyed by symbol.

    ``year`` makes the reports use that year instead of each company's latest. ``even`` indicates
    that the data is not skewed by symbol, which lets joins and windows share one shuffle by symbol.
    """

    def __init__(
        self,
        financials: DataFrame,
        companies: DataFrame,
        *,
        year: int | None = None,
        even: bool = False,
    ):
        self.financials = financials
        self.companies = companies
        self.year = year
        self.even = even
        self._is_stored = False

    @classmethod
    def from_release(cls, release: Release, year: int | None = None) -> Warehouse:
        """Read the tables published by the load job."""
        return cls(release.read("financials"), release.read("companies"), year=year)

    @classmethod
    def from_history(
        cls,
        history: DataFrame,
        companies: DataFrame,
        *,
        growth: bool = True,
        year: int | None = None,
    ) -> Warehouse:
        """Derive the KPIs from stored measures. Disabling ``growth`` avoids a per-company sort."""
        if growth:
            periods = company_periods(history)
            df, even = add_growth(periods), not periods.sliced
        else:
            df, even = filter_valid_periods(history), False
        financials = add_ratios(df).withColumnRenamed("year", "fiscal_year_int")
        return cls(financials, companies, year=year, even=even)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        *,
        growth: bool = True,
        year: int | None = None,
    ) -> Warehouse:
        """Read ``financial_history`` and ``company_master`` from a directory of input tables."""
        history = read_table(spark, data_dir, "financial_history")
        companies = read_table(spark, data_dir, "company_master")
        return cls.from_history(history, companies, growth=growth, year=year)

    @cached_property
    def periods(self) -> DataFrame:
        """Fact rows inner-joined to companies, with ``year``, name, sector and industry."""
        return self._join_companies(self._facts)

    @cached_property
    def latest(self) -> DataFrame:
        """The ``periods`` rows for each company's latest year, or for ``year`` if set."""
        if self.even or self.year is not None:
            return self._join_companies(self._reporting_year(self._facts))
        # Join companies to their latest year first so the fact table is shuffled only once.
        companies = get_latest_years(self._facts).join(self._companies, "symbol")
        return lookup_join(self._facts, companies, ["symbol", "year"])

    def materialized(self, store: Store = pin_as_table) -> Warehouse:
        """Materialize ``periods`` and ``latest`` so that reports share a consistent snapshot."""
        snapshot = self.joined_once(*_REPORT_METRICS, store=store)
        snapshot.latest = store(snapshot.latest)
        return snapshot

    def joined_once(self, *metrics: str, store: Store = pin) -> Warehouse:
        """Materialize ``periods`` with the given metrics so that ``latest`` can reuse the join."""
        if self._is_stored:
            return self
        snapshot = Warehouse(
            self.financials, self.companies, year=self.year, even=self.even
        )
        snapshot.periods = store(self.periods.select(*_LABEL_COLUMNS, *metrics))
        snapshot.latest = self._reporting_year(snapshot.periods)
        snapshot._is_stored = True
        return snapshot

    @cached_property
    def _facts(self) -> DataFrame:
        return self.financials.withColumn("year", expr("int(fiscal_year_int)"))

    @cached_property
    def _companies(self) -> DataFrame:
        return self.companies.select("symbol", "name", "sector", "industry")

    def _reporting_year(self, df: DataFrame) -> DataFrame:
        if self.year is not None:
            return df.where(col("year") == self.year)
        return filter_latest_year(df, even=self.even)

    def _join_companies(self, df: DataFrame) -> DataFrame:
        """Join the company dimension without a broadcast hint, since it grows with the data."""
        if self.even:
            return df.join(self._companies, "symbol")
        return lookup_join(df, self._companies, ["symbol"])

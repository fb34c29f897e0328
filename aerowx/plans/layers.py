"""Lazy access to every layer, derived from one folder of landed tables.

Nothing is computed until an action runs: each property returns a
DataFrame whose plan reads the landed Parquet tables, and Catalyst prunes
and optimizes the whole chain at once. Repeated subtrees inside one query
(silver observations feed both the pairs and the conditions) share one
shuffle through exchange reuse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aerowx.plans import bronze, gold, hazards, silver
from aerowx.session import configure
from aerowx.sources import tables


class WeatherLayers:
    """Bronze, silver and gold frames over the tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, airports_csv: str | None = None):
        self.spark = configure(spark)
        self.root = root
        self.airports_csv = airports_csv

    # landed tables
    @cached_property
    def metar_reports(self) -> DataFrame:
        return tables.metar_reports(self.spark, self.root)

    @cached_property
    def taf_bulletins(self) -> DataFrame:
        return tables.taf_bulletins(self.spark, self.root)

    @cached_property
    def airport_directory(self) -> DataFrame:
        return tables.airport_directory(self.spark, self.root, self.airports_csv)

    @cached_property
    def feed_responses(self) -> DataFrame:
        return tables.feed_responses(self.spark, self.root)

    # bronze
    @cached_property
    def surviving_observations(self) -> DataFrame:
        return bronze.surviving_observations(self.metar_reports)

    @cached_property
    def bronze_observations(self) -> DataFrame:
        return self.surviving_observations.select(*bronze.BRONZE_OBSERVATION_COLUMNS)

    @cached_property
    def surviving_bulletins(self) -> DataFrame:
        return bronze.surviving_bulletins(self.taf_bulletins)

    @cached_property
    def bronze_forecasts(self) -> DataFrame:
        return bronze.bronze_forecasts(self.taf_bulletins)

    # silver
    @cached_property
    def enriched_observations(self) -> DataFrame:
        return silver.enriched_observations(self.bronze_observations, self.airport_directory)

    @cached_property
    def period_details(self) -> DataFrame:
        return silver.forecast_period_details(self.surviving_bulletins, self.airport_directory)

    @cached_property
    def forecast_periods(self) -> DataFrame:
        return self.period_details.select(*silver.FORECAST_PERIOD_COLUMNS)

    @cached_property
    def forecast_actuals(self) -> DataFrame:
        return silver.forecast_actuals(
            self.forecast_periods, self.enriched_observations, self.landed_report_times
        )

    @cached_property
    def landed_report_times(self) -> DataFrame:
        return silver.landed_report_times(self.metar_reports)

    # gold (unordered forms; the report functions order them)
    @cached_property
    def latest_conditions(self) -> DataFrame:
        latest = bronze.latest_observations(self.metar_reports)
        return silver.enriched_observations(latest, self.airport_directory).select(*gold.AIRPORT_CONDITION_COLUMNS)

    @cached_property
    def accuracy_by_station(self) -> DataFrame:
        return gold.accuracy_by_station(self.forecast_actuals)

    # hazards
    @cached_property
    def categorized_pairs(self) -> DataFrame:
        return hazards.categorized_pairs(
            self.period_details, self.enriched_observations, self.landed_report_times
        )

    @cached_property
    def low_visibility_events(self) -> DataFrame:
        return hazards.low_visibility_events(self.enriched_observations)

    @cached_property
    def wind_disruption_windows(self) -> DataFrame:
        return hazards.wind_disruption_windows(self.enriched_observations)

    @cached_property
    def episodes(self) -> DataFrame:
        return hazards.all_episodes(self.low_visibility_events, self.wind_disruption_windows)

    @cached_property
    def hourly_conditions(self) -> DataFrame:
        return hazards.hourly_conditions(self.enriched_observations)

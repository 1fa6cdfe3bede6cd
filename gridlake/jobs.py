"""One callable per named query: each takes (spark, source_dir) and returns a DataFrame.

source_dir holds the five bronze tables as Parquet (<name>.parquet). Jobs that build
tables publish them in the `gridlake` schema of the session catalog and return the rows
read back from the catalog. REFERENCE_YEAR is the year plant ages are reported for, since
the bundled readings cover 2025; pass as_of_year=None to use the current year instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake import schemas
from gridlake.operators import (
    analytics,
    dashboard,
    forecast,
    gold,
    quality,
    questions,
    registry,
    silver,
    synthetic,
    units,
    validation,
)
from gridlake.plans import corrections, deliveries, medallion
from gridlake.plans import dashboard as dashboard_plan
from gridlake.session import scratch_path
from gridlake.sources import files, xlsx
from gridlake.sources.bronze import Bronze, load_bronze, read_bronze_table
from gridlake.sources.catalog import DEFAULT_SCHEMA
from gridlake.streaming import stateful

REFERENCE_YEAR = 2025
QUARANTINE_TABLE = "quarentena_geracao"


def _bronze(spark: SparkSession, source_dir: str) -> Bronze:
    return load_bronze(spark, source_dir)


def _readings(b: Bronze) -> DataFrame:
    return silver.silver_readings(b.fact)


def _plants(b: Bronze, as_of_year: int | None = REFERENCE_YEAR) -> DataFrame:
    return silver.silver_plants(b.plants, b.towns, as_of_year)


def _by_plant(b: Bronze) -> DataFrame:
    return gold.gold_by_plant(_readings(b), _plants(b))


def _plant_rows(b: Bronze) -> DataFrame:
    """The rows and measures of the per-plant gold table without rank and share, for
    answers that do not use them (no ranking pass, no checkpoint)."""
    return gold.plant_totals_with_attributes(gold.plant_reading_totals(_readings(b)), _plants(b))


def _by_source(b: Bronze) -> DataFrame:
    return gold.gold_by_source(_readings(b), _plants(b))


def _by_submarket(b: Bronze) -> DataFrame:
    return gold.gold_by_submarket(_readings(b), _plants(b))


def _unit_performance(b: Bronze) -> DataFrame:
    return silver.silver_unit_performance(_readings(b), b.units, b.manufacturers)


# Medallion builds -------------------------------------------------------------------------


def build_silver_geracao(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Publish silver_geracao (valid, typed readings) and return it; rejects are counted."""
    return medallion.publish_silver_readings(_bronze(spark, source_dir).fact, schema).table


def build_silver_usinas(
    spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA, as_of_year: int | None = REFERENCE_YEAR
) -> DataFrame:
    """Publish silver_usinas (plants with geography and age) and return it."""
    b = _bronze(spark, source_dir)
    return medallion.publish(_plants(b, as_of_year), schemas.SILVER_PLANTS, schema)


def build_silver_desempenho_unidades(
    spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish silver_desempenho_unidades (per-unit performance) and return it."""
    return medallion.publish(_unit_performance(_bronze(spark, source_dir)), schemas.SILVER_UNIT_PERFORMANCE, schema)


def build_gold_por_usina(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Publish gold_geracao_por_usina (per plant totals, rank and share) and return it."""
    return medallion.publish(_by_plant(_bronze(spark, source_dir)), schemas.GOLD_BY_PLANT, schema)


def build_gold_por_fonte(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Publish gold_geracao_por_fonte (per source and fuel) and return it."""
    return medallion.publish(_by_source(_bronze(spark, source_dir)), schemas.GOLD_BY_SOURCE, schema)


def build_gold_por_submercado(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Publish gold_geracao_por_submercado (per submarket and region) and return it."""
    return medallion.publish(_by_submarket(_bronze(spark, source_dir)), schemas.GOLD_BY_SUBMARKET, schema)


def refresh_medallion_tables(
    spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA, as_of_year: int | None = REFERENCE_YEAR
) -> DataFrame:
    """Rebuild all six derived tables in order; returns (tabela, linhas)."""
    return medallion.refresh_medallion_tables(spark, _bronze(spark, source_dir), schema, as_of_year)


def validate_derived_tables(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Refresh, then report whether each derived table exists and its row count."""
    medallion.refresh_medallion_tables(spark, _bronze(spark, source_dir), schema, REFERENCE_YEAR)
    return medallion.derived_table_counts(spark, schema)


def publish_gold_comments(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Refresh twice, then return the comments the catalog holds on the gold tables."""
    for _ in range(2):
        medallion.refresh_medallion_tables(spark, _bronze(spark, source_dir), schema, REFERENCE_YEAR)
    return medallion.gold_comments(spark, schema)


# Dashboard ----------------------------------------------------------------------------------


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline: total energy, distinct plant names, mean of plant availability, total fuel."""
    return dashboard.kpi_summary(_plant_rows(_bronze(spark, source_dir)))


def kpi_summary_pt_br(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline figures as Brazilian-formatted text (thousands '.', decimal ',', MWh, %)."""
    return dashboard.kpi_summary_pt_br(_plant_rows(_bronze(spark, source_dir)))


def generation_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy (2 dp) and plants per source and fuel, largest first."""
    return dashboard.generation_by_source(_by_source(_bronze(spark, source_dir)))


def plant_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plants by generation rank with name, source, state, energy (2 dp) and share."""
    return dashboard.plant_ranking(_by_plant(_bronze(spark, source_dir)))


def generation_by_submarket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy, plants and states per grid submarket and region, largest first."""
    return dashboard.generation_by_submarket(_by_submarket(_bronze(spark, source_dir)))


def generation_by_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy per six-hour shift and source (source from the raw registry), in shift order."""
    b = _bronze(spark, source_dir)
    return dashboard.generation_by_shift(_readings(b), b.plants)


def plant_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each plant's mean availability in percent (1 dp), highest first."""
    return dashboard.plant_availability(_plant_rows(_bronze(spark, source_dir)))


def plants_below_expected_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plants whose mean availability is below their manufacturers' reference."""
    b = _bronze(spark, source_dir)
    return dashboard.plants_below_expected_availability(_plant_rows(b), b.units, b.manufacturers)


def filtered_plant_dashboard(
    spark: SparkSession,
    source_dir: str,
    fonte: str | None = questions.SOLAR,
    uf: str | None = None,
    submercado: str | None = None,
) -> DataFrame:
    """The per-plant table recomputed for one selection (default: solar plants), ranked within it."""
    b = _bronze(spark, source_dir)
    return dashboard.filtered_plant_dashboard(_readings(b), _plants(b), fonte, uf, submercado)


def filtered_dashboard_datasets(
    spark: SparkSession,
    source_dir: str,
    fonte: str | None = questions.THERMAL,
    uf: str | None = None,
    submercado: str | None = "Norte",
) -> DataFrame:
    """All six dashboard datasets for one selection (default: thermal plants in the north), in one table."""
    b = _bronze(spark, source_dir)
    return dashboard.combined_datasets(dashboard.filtered_datasets(_readings(b), _plants(b), fonte, uf, submercado))


def plant_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of rows of the per-plant gold table, the unknown-plant group included."""
    return dashboard.plant_count(_plant_rows(_bronze(spark, source_dir)))


def generation_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy, plant count and share of total per state."""
    return dashboard.generation_by_state(_plant_rows(_bronze(spark, source_dir)))


# Business questions -------------------------------------------------------------------------


def top_plant(spark: SparkSession, source_dir: str, metric: str = "geracao_total_mwh") -> DataFrame:
    """The plant with the most energy (or another metric); ties to the smaller id."""
    return questions.top_plant(gold.add_share(_plant_rows(_bronze(spark, source_dir))), metric)


def source_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source's share of total generation."""
    return questions.source_share(_by_source(_bronze(spark, source_dir)))


def fuel_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fuel's share of total generation."""
    return questions.fuel_share(_by_source(_bronze(spark, source_dir)))


def submarket_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each grid submarket's share of total generation, summed over its regions."""
    return questions.submarket_share(_by_submarket(_bronze(spark, source_dir)))


def compare_fuels(
    spark: SparkSession, source_dir: str, fuels: tuple[str, ...] = questions.DEFAULT_FUELS
) -> DataFrame:
    """Natural gas against coal: energy, mean energy per reading, availability, plants."""
    b = _bronze(spark, source_dir)
    return questions.compare_fuels(_readings(b), _plants(b), fuels)


def top_submarket(spark: SparkSession, source_dir: str) -> DataFrame:
    """The grid submarket with the most energy over all its regions."""
    return questions.top_submarket(_by_submarket(_bronze(spark, source_dir)))


def thermal_availability(spark: SparkSession, source_dir: str, fonte: str = questions.THERMAL) -> DataFrame:
    """Mean of the thermal plants' mean availability, and how many plants."""
    return questions.source_availability(_plant_rows(_bronze(spark, source_dir)), fonte)


def total_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total fuel consumed over all plants."""
    return questions.total_fuel(_plant_rows(_bronze(spark, source_dir)))


def top_plants_by_share(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k plants (default 5) with the largest share of generation."""
    return questions.top_plants_by_share(gold.add_share(_plant_rows(_bronze(spark, source_dir))), k)


def solar_hourly_profile(spark: SparkSession, source_dir: str, fonte: str = questions.SOLAR) -> DataFrame:
    """Hour-of-day energy profile of one source (default solar), night zeros included."""
    b = _bronze(spark, source_dir)
    return questions.hourly_profile(_readings(b), _plants(b), fonte)


# Analytics ----------------------------------------------------------------------------------


def daily_generation_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily energy, reporting units and availability per source."""
    b = _bronze(spark, source_dir)
    return analytics.daily_generation_by_source(_readings(b), _plants(b))


def capacity_factor_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plant capacity factor: energy over installed power times hours reported."""
    b = _bronze(spark, source_dir)
    return analytics.capacity_factor_by_plant(_readings(b), _plants(b))


def top_unit_per_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each plant's unit with the highest capacity factor."""
    return analytics.top_unit_per_plant(_unit_performance(_bronze(spark, source_dir)))


def manufacturer_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per manufacturer: units, energy, capacity factor, availability and gap to reference."""
    return analytics.manufacturer_performance(_unit_performance(_bronze(spark, source_dir)))


def source_mix_by_submarket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy per source inside each submarket and its share of the submarket."""
    b = _bronze(spark, source_dir)
    return analytics.source_mix_by_submarket(_readings(b), _plants(b))


def shift_share_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each source's energy splits over the four shifts."""
    b = _bronze(spark, source_dir)
    return analytics.shift_share_by_source(_readings(b), _plants(b))


def peak_hour_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each plant's hour of day with the most energy in total."""
    return analytics.peak_hour_by_plant(_readings(_bronze(spark, source_dir)))


def fuel_intensity_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fuel used per MWh generated, per plant."""
    return analytics.fuel_intensity_by_plant(_plant_rows(_bronze(spark, source_dir)))


def fuel_intensity_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fuel used per MWh generated, per source and fuel, over readings that report fuel."""
    b = _bronze(spark, source_dir)
    return analytics.fuel_intensity_by_source(_readings(b), _plants(b))


def units_below_reference_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units whose mean availability is below their manufacturer's reference."""
    return analytics.units_below_reference_availability(_unit_performance(_bronze(spark, source_dir)))


def thermal_idle_available_hours(spark: SparkSession, source_dir: str, limite: float = 0.9) -> DataFrame:
    """Per thermal plant, readings with zero output while available (not dispatched)."""
    b = _bronze(spark, source_dir)
    return analytics.thermal_idle_available_hours(_readings(b), _plants(b), limite)


def unit_outage_events(spark: SparkSession, source_dir: str, limite: float = 0.5) -> DataFrame:
    """Forced-outage events of thermal units: runs of hours with zero output and low availability."""
    b = _bronze(spark, source_dir)
    return analytics.unit_outage_events(_readings(b), _plants(b), limite)


def availability_loss_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy each plant could not generate while its units were unavailable, and the share lost."""
    b = _bronze(spark, source_dir)
    return analytics.availability_loss_by_plant(_readings(b), b.units, _plants(b))


def latest_reading_per_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent valid reading of each unit."""
    return analytics.latest_reading_per_unit(_readings(_bronze(spark, source_dir)))


def hourly_fleet_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet energy, reporting units and readings per reading hour."""
    return analytics.hourly_fleet_generation(_readings(_bronze(spark, source_dir)))


def cumulative_generation_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily energy per plant and its running total."""
    return analytics.cumulative_generation_by_plant(_readings(_bronze(spark, source_dir)))


def approx_distinct_units_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reporting units per day (HyperLogLog sketches, about 0.8% error)."""
    return analytics.approx_distinct_units_per_day(_readings(_bronze(spark, source_dir)))


def approx_generation_percentiles_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of energy per reading by source (KLL sketches)."""
    b = _bronze(spark, source_dir)
    return analytics.approx_generation_percentiles_by_source(_readings(b), _plants(b))


# Current readings: each reading once, in its latest version --------------------------------


def gold_restatement_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each plant's published energy and rank change once corrected readings count only once."""
    b = _bronze(spark, source_dir)
    return gold.restatement_by_plant(_readings(b), corrections.current_readings(b.fact), b.plants)


def forecast_plant_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each plant's hourly energy in the last three days, forecast from the days before, and as measured."""
    b = _bronze(spark, source_dir)
    return forecast.forecast_plants(corrections.current_readings(b.fact), b.plants)


def estimate_missing_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy of every unit in every hour, estimated where no valid reading exists."""
    b = _bronze(spark, source_dir)
    return units.estimate_missing_generation(b.fact, corrections.current_readings(b.fact), b.units)


def abnormal_fuel_use(spark: SparkSession, source_dir: str, limite: float = 0.12) -> DataFrame:
    """Readings whose fuel per MWh is far from the unit's own median."""
    b = _bronze(spark, source_dir)
    return units.abnormal_fuel_use(corrections.current_readings(b.fact), b.units, limite)


def units_against_plant_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unit's energy against that of its plant's median unit, hour by hour."""
    b = _bronze(spark, source_dir)
    return units.units_against_plant_peers(corrections.current_readings(b.fact), b.units)


def reprocess_month(
    spark: SparkSession, source_dir: str, ano: int = 2025, mes: int = 6, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish silver_geracao, then replace one month of it with corrected readings; returns the table."""
    fact = _bronze(spark, source_dir).fact
    medallion.publish_silver_readings(fact, schema)
    return corrections.replace_month(spark, fact, ano, mes, schema)


def publish_checked_deliveries(
    spark: SparkSession, source_dir: str, limite: float = 0.02, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish readings from deliveries with at most a share of invalid rows; hold the others back."""
    b = _bronze(spark, source_dir)
    return deliveries.publish_checked_deliveries(spark, b.fact, _plants(b), limite, schema)


# Data quality -------------------------------------------------------------------------------


def quarantine_invalid_readings(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Publish the quarantine table of rejected readings and return it."""
    rejected = quality.quarantine_invalid_readings(_bronze(spark, source_dir).fact)
    return medallion.publish(rejected, QUARANTINE_TABLE, schema)


def rejected_readings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows kept and rejected by the silver rules, per reason."""
    return quality.rejected_readings_report(_bronze(spark, source_dir).fact)


def duplicate_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading ids delivered more than once, with versions and first and last arrival."""
    return quality.duplicate_readings(_bronze(spark, source_dir).fact)


def orphan_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings whose unit or plant reference is null, unknown or contradicts the registry."""
    b = _bronze(spark, source_dir)
    return quality.orphan_readings(b.fact, b.units)


def late_readings(spark: SparkSession, source_dir: str, limite_horas: float = 48) -> DataFrame:
    """Readings that arrived more than limite_horas after the hour they measure."""
    return quality.late_readings(_bronze(spark, source_dir).fact, limite_horas)


def reading_gaps_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered unit, missing hours in the observed period and the longest gap."""
    b = _bronze(spark, source_dir)
    return quality.reading_gaps_by_unit(b.fact, b.units)


def file_ingest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: rows, valid and rejected rows, distinct readings, hours covered."""
    return quality.file_ingest_summary(_bronze(spark, source_dir).fact)


def unit_code_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units whose code is null, malformed or names another plant."""
    return quality.unit_code_conformance(_bronze(spark, source_dir).units)


def conform_plant_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plants with source, fuel and town in their known spelling, and their town's attributes."""
    b = _bronze(spark, source_dir)
    return registry.conform_plants(b.plants, b.towns)


def conform_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered reading with its plant from the unit registry and its time in either spelling."""
    b = _bronze(spark, source_dir)
    return registry.conform_readings(b.fact, b.units)


def unmatched_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plants whose town and state miss the lookup, and whether tidying the text would fix it."""
    b = _bronze(spark, source_dir)
    return quality.unmatched_municipalities(b.plants, b.towns)


def unmatched_manufacturers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units whose manufacturer misses the lookup, and whether tidying the text would fix it."""
    b = _bronze(spark, source_dir)
    return quality.unmatched_manufacturers(b.units, b.manufacturers)


def late_delivery_rate_by_day(spark: SparkSession, source_dir: str, limit_hours: int = 48) -> DataFrame:
    """Per landing day, the share of readings that came over limit_hours after their hour."""
    return quality.late_delivery_rate_by_day(_bronze(spark, source_dir).fact, limit_hours)


def submarket_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy by submarket, source and hour of the day, for dispatch planning."""
    b = _bronze(spark, source_dir)
    return analytics.submarket_hourly_profile(_readings(b), _plants(b))


def monthly_capacity_factor_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity factor of each source in each calendar month."""
    b = _bronze(spark, source_dir)
    return analytics.monthly_capacity_factor_by_source(_readings(b), b.units, b.plants)


# Validation ---------------------------------------------------------------------------------


def validate_bronze_row_counts(spark: SparkSession, source_dir: str, expected: dict[str, int]) -> DataFrame:
    """Compare the row counts of the bronze tables in source_dir with expected counts."""
    loaders = {name: (lambda n=name: read_bronze_table(spark, source_dir, n)) for name in expected}
    return validation.validate_row_counts(spark, loaders, expected)


def validate_bronze_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored against expected column types, with counts of values that would not convert."""
    return validation.validate_schema(_bronze(spark, source_dir).by_name())


def validate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate and null keys and null and orphan references of the star schema."""
    return validation.validate_keys(_bronze(spark, source_dir).by_name())


def infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """A proposed type (bigint, double, timestamp_ntz or string) for every text column."""
    return validation.infer_types(_bronze(spark, source_dir).by_name())


def preview_readings(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first n raw readings by id, arrival and file."""
    return validation.preview_readings(_bronze(spark, source_dir).fact, n)


# Files ------------------------------------------------------------------------------------


def export_gold_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write gold_geracao_por_usina as CSV into a new folder and return it read back."""
    by_plant = _by_plant(_bronze(spark, source_dir))
    folder = scratch_path(spark, "export-gold-csv")
    files.write_csv(by_plant, folder)
    return files.read_csv(spark, folder, by_plant.schema, multi_line=True)


def export_plant_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one workbook per state from gold_geracao_por_usina; returns (uf, arquivo, linhas)."""
    by_plant = _by_plant(_bronze(spark, source_dir))
    folder = scratch_path(spark, "export-plant-workbooks")
    return xlsx.write_workbooks(by_plant, folder, by="uf")


def refresh_dashboard_datasets(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Refresh the medallion tables, then publish all six dashboard datasets from them."""
    b = _bronze(spark, source_dir)
    medallion.refresh_medallion_tables(spark, b, schema, REFERENCE_YEAR)
    return dashboard_plan.refresh_dashboard_datasets(spark, b.plants, schema)


# Synthetic data ------------------------------------------------------------------------------


def generate_units(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Seeded synthetic units for every registered plant."""
    b = _bronze(spark, source_dir)
    return synthetic.generate_units(b.plants, b.manufacturers, seed)


def generate_readings(
    spark: SparkSession, source_dir: str, start: str = "2025-06-01 00:00:00", hours: int = 72, seed: int = 42
) -> DataFrame:
    """Seeded synthetic hourly readings for every registered unit."""
    b = _bronze(spark, source_dir)
    return synthetic.generate_readings(b.units, b.plants, start, hours, seed)


def hourly_generation_with_cutoff(spark: SparkSession, source_dir: str, max_delay_hours: int = 48) -> DataFrame:
    """Energy per reading hour, counting readings that arrived within max_delay_hours of the
    hour's end: the batch twin of the streaming hourly windows."""
    return stateful.hourly_generation_with_cutoff(_readings(_bronze(spark, source_dir)), max_delay_hours)

"""Jobs over a loaded dataset (``source_catalog`` and ``records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from censolake.operators import audits, browse, editions, indicators, migrate, places, profiles, views
from censolake.operators import catalog as cat_ops
from censolake.session import new_output_dir
from censolake.sinks import exports, source_tables
from censolake.sources.tables import catalog_and_records, read_table


def period_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.period_view(*catalog_and_records(spark, data_dir))


def consolidated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.consolidated_view(*catalog_and_records(spark, data_dir))


def list_sources(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return browse.list_sources(read_table(spark, data_dir, "source_catalog"), **filters)


def query_records(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return browse.query_records(*catalog_and_records(spark, data_dir), **filters)


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.decode_payloads(read_table(spark, data_dir, "records"))


def compact_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return migrate.compact_payloads(read_table(spark, data_dir, "records"))


def rekey_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "rekey_dataset")
    return migrate.rekey_dataset(*catalog_and_records(spark, data_dir), catalog_out=f"{out}/source_catalog")


def export_csv(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    out = new_output_dir(spark, "export_csv")
    return exports.export_csv(*catalog_and_records(spark, data_dir), out_dir=out, **filters)


def export_json(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    out = new_output_dir(spark, "export_json")
    return exports.export_json(*catalog_and_records(spark, data_dir), out_dir=out, **filters)


def export_by_census_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "export_by_census_partitioned")
    return exports.export_by_census_partitioned(spark, *catalog_and_records(spark, data_dir), out_dir=out)


def catalog_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.catalog_count_audit(*catalog_and_records(spark, data_dir))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.orphan_records(*catalog_and_records(spark, data_dir))


def invalid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.invalid_payloads(read_table(spark, data_dir, "records"))


def module_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.module_year_coverage(*catalog_and_records(spark, data_dir))


def double_loaded_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.double_loaded_sources(*catalog_and_records(spark, data_dir))


def remove_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "remove_duplicate_loads")
    catalog, records = audits.remove_duplicate_loads(*catalog_and_records(spark, data_dir))
    catalog.write.mode("overwrite").parquet(f"{out}/source_catalog")
    records.write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def payload_field_filter(spark: SparkSession, data_dir: str, name: str = "entidad",
                         value: str = "Las Ánimas") -> DataFrame:
    return audits.payload_field_filter(read_table(spark, data_dir, "records"), name, value)


def dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.dataset_info(spark, *catalog_and_records(spark, data_dir))


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.load_statistics(read_table(spark, data_dir, "records"))


def records_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.records_by_state(*catalog_and_records(spark, data_dir))


def geo_coverage_by_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.geo_coverage_by_census(*catalog_and_records(spark, data_dir))


def field_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.field_dictionary(read_table(spark, data_dir, "records"))


def field_value_profile(spark: SparkSession, data_dir: str, top: int | None = None) -> DataFrame:
    return profiles.field_value_profile(read_table(spark, data_dir, "records"), top)


def build_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "build_gazetteer")
    editions.build_gazetteer(*catalog_and_records(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def compare_edition_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return editions.compare_edition_fields(*catalog_and_records(spark, data_dir))


def geo_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.geo_key_conflicts(read_table(spark, data_dir, "records"))


def staged_vs_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.staged_vs_loaded(read_table(spark, data_dir, "staging_lines"),
                                   *catalog_and_records(spark, data_dir))


def publish_source_tables(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """One typed table per loaded source, and the columns of all tables."""
    return source_tables.publish_source_tables(*catalog_and_records(spark, data_dir), new_output_dir(spark, "publish_source_tables"), **options)


def indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every numeric field per state and edition, beside the edition before."""
    return indicators.indicator_series(*catalog_and_records(spark, data_dir))


def backfill_geography(spark: SparkSession, data_dir: str, rules: cat_ops.GeographyRules = cat_ops.PAYLOAD_RULES) -> DataFrame:
    """Write all records with missing geographic columns filled from their payloads."""
    out = new_output_dir(spark, "backfill_geography")
    cat_ops.backfill_geography(read_table(spark, data_dir, "records"), rules).write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records").select("id", "source_id", "geo_key", "state", "municipality", "changed")


def rank_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities of each state ranked by every numeric field."""
    return indicators.rank_municipalities(*catalog_and_records(spark, data_dir))


def correlated_indicators(spark: SparkSession, data_dir: str, min_places: int = 30) -> DataFrame:
    """Correlation of the numeric fields of all censuses over municipalities."""
    return indicators.correlated_indicators(*catalog_and_records(spark, data_dir), min_places)


def assign_keys_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records with keys found by municipality name; return those that had none."""
    out = new_output_dir(spark, "assign_keys_by_name")
    places.assign_keys_by_name(*catalog_and_records(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records").filter("candidates is not null").select("id", "source_id", "candidates", "geo_key")

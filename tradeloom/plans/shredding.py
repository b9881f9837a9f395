"""Jobs that shred raw XML documents into relational tables and profile their structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.xml_readers import Path
from tradeloom.operators import shredding, structure
from tradeloom.operators.reports import reports
from tradeloom.sources.dataset import Dataset
from tradeloom.sources.tables import replace_table
from tradeloom.sources.workspace import new_temp_path
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def _build_extraction_paths(vocabulary: Vocabulary) -> dict[str, Path]:
    return {
        "send_to": vocabulary.here / "header/sendTo",
        "contract": vocabulary.trade_id(vocabulary.contract_scheme),
        "regime": vocabulary.information / "reportingRegime/name",
        "note": vocabulary.here / "trade/tradeHeader/note",
        "agent": vocabulary.party_code("agent"),
    }


def report_table(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Save and return all typed fields of every report, so that analyses can skip reparsing."""
    reports_df = reports(
        Dataset(spark, data_dir).documents(), vocabulary.fields(), vocabulary
    )
    return replace_table(reports_df, new_temp_path(spark, "reports"))


def xml_field_extract(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract the configured XML paths from every report, without field-specific code."""
    return shredding.extract_path_matches(
        Dataset(spark, data_dir).documents(),
        _build_extraction_paths(vocabulary),
        vocabulary,
    )


def party_flatten(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Flatten each report's parties into rows, regardless of role."""
    return shredding.party_table(Dataset(spark, data_dir).documents(), vocabulary)


def swap_legs(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Save and return a typed table of swap legs, including each leg's payer and receiver."""
    legs = shredding.leg_table(Dataset(spark, data_dir).documents(), vocabulary)
    return replace_table(legs, new_temp_path(spark, "legs"))


def trade_identifiers(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """List all identifiers in the reports, so that a trade can be looked up by any of them."""
    return shredding.build_identifier_table(
        Dataset(spark, data_dir).documents(), vocabulary
    )


def reporting_regimes(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count the trades that each party must report, by regime and supervisory body."""
    return shredding.count_reporting_obligations(
        Dataset(spark, data_dir).documents(), vocabulary
    )


def notional_steps(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Explode amortizing leg schedules into date ranges with their effective notional."""
    return shredding.build_notional_periods(
        Dataset(spark, data_dir).documents(), vocabulary
    )


def xml_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return all document values by XML path, for querying without reparsing."""
    nodes = structure.build_node_table(Dataset(spark, data_dir).documents())
    return replace_table(nodes, new_temp_path(spark, "nodes"))


def xml_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile document structure: each path's frequency, repetitions and longest value."""
    return structure.profile_paths(Dataset(spark, data_dir).documents())


def approx_path_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each path, to distinguish identifiers from codes."""
    return structure.estimate_path_cardinality(Dataset(spark, data_dir).documents())


def xml_schema_drift(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Detect week-over-week schema drift: elements that a venue starts or stops sending."""
    return structure.detect_schema_drift(
        Dataset(spark, data_dir).documents(), vocabulary
    )

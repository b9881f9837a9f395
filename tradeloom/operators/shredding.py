"""Flatten repeated report elements into tables: parties, legs, identifiers, obligations, steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import with_columns_no_pushdown
from tradeloom.functions.text import as_amount, as_date, trim_to_null
from tradeloom.functions.xml_readers import (
    OWN_TEXT,
    Path,
    Reader,
    attribute,
    each,
    first,
    struct_of,
)
from tradeloom.operators.reports import STATUS_FIELDS, current_reports, is_open, reports
from tradeloom.vocabulary import DEFAULT_VOCABULARY, NOTIONAL_SCHEDULE, Vocabulary

LEG_FIELDS = (
    "start_date",
    "end_date",
    "notional",
    "currency",
    "fixed_rate",
    "rate_index",
)


def extract_path_matches(
    raw: DataFrame,
    paths: Mapping[str, Path],
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the match count and the first and last matched text per report and named path."""
    section_readers = {
        f"matches_{index}": each(path) for index, path in enumerate(paths.values())
    }
    match_structs = [
        F.struct(F.lit(name).alias("field_name"), F.col(section).alias("texts"))
        for name, section in zip(paths, section_readers)
    ]
    return (
        reports(raw, [], vocabulary, **section_readers)
        .select("row_id", F.inline(F.array(*match_structs)))
        .select(
            "row_id",
            "field_name",
            F.size("texts").alias("match_count"),
            trim_to_null(F.get("texts", 0)).alias("first_text"),
            trim_to_null(F.try_element_at("texts", F.lit(-1))).alias("last_text"),
        )
    )


def party_table(
    raw: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return one row per top-level party of each report, regardless of role."""
    base_path = vocabulary.here
    party_reader = struct_of(
        party_role=attribute("id"),
        code=first(
            base_path / "partyId",
            struct_of(text=OWN_TEXT, scheme=attribute("partyIdScheme")),
        ),
        name=first(base_path / "partyName"),
    )
    return (
        reports(
            raw,
            ["trade_id"],
            vocabulary,
            parties=each(vocabulary.parties, party_reader),
        )
        .select("row_id", "trade_id", F.posexplode("parties").alias("place", "party"))
        .select(
            "row_id",
            (F.col("place") + 1).alias("party_position"),
            "trade_id",
            "party.party_role",
            trim_to_null(F.col("party.code.text")).alias("party_code"),
            trim_to_null(F.col("party.name")).alias("party_name"),
            F.col("party.code.scheme").alias("code_scheme"),
        )
    )


def _parties_reader(vocabulary: Vocabulary) -> Reader:
    party_reader = struct_of(
        role=attribute("id"), code=first(vocabulary.here / "partyId")
    )
    return each(vocabulary.parties, party_reader)


def _with_party_index(reports_df: DataFrame) -> DataFrame:
    """Replace ``parties`` with ``roles`` and ``codes`` arrays for parties with a ``partyId``."""
    parties_with_code = F.filter("parties", lambda party: party["code"].isNotNull())
    return with_columns_no_pushdown(
        reports_df, roles=parties_with_code["role"], codes=parties_with_code["code"]
    ).drop("parties")


def _party_code(role: Column) -> Column:
    """Look up the first party code for a role in the row's party index."""
    return trim_to_null(F.get("codes", F.array_position("roles", role).cast("int") - 1))


def _href_reader(vocabulary: Vocabulary, name: str) -> Reader:
    return first(vocabulary.here / name, attribute("href"))


def _leg_section_readers(
    vocabulary: Vocabulary, names: tuple[str, ...], **extra_readers: Reader
) -> dict[str, Reader]:
    fields = vocabulary.leg_fields(vocabulary.here)
    leg_reader = struct_of(
        payer=_href_reader(vocabulary, "payerPartyReference"),
        receiver=_href_reader(vocabulary, "receiverPartyReference"),
        **{name: first(fields[name].path) for name in names},
        **extra_readers,
    )
    return {
        "legs": each(vocabulary.legs, leg_reader),
        "parties": _parties_reader(vocabulary),
    }


def _explode_legs(
    reports_df: DataFrame,
    vocabulary: Vocabulary,
    names: tuple[str, ...],
    *extra_columns: str,
) -> DataFrame:
    fields = vocabulary.leg_fields(vocabulary.here)
    leg = F.col("leg")
    legs_df = _with_party_index(reports_df).select(
        "*", F.posexplode("legs").alias("place", "leg")
    )
    return legs_df.select(
        "row_id",
        (F.col("place") + 1).alias("leg_position"),
        "trade_id",
        _party_code(leg["payer"]).alias("payer"),
        _party_code(leg["receiver"]).alias("receiver"),
        *[fields[name].value(leg[name]).alias(name) for name in names],
        *[leg[name].alias(name) for name in extra_columns],
    )


def leg_table(raw: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Return one typed row per report leg, with payer and receiver resolved to party codes."""
    reports_df = reports(
        raw, ["trade_id"], vocabulary, **_leg_section_readers(vocabulary, LEG_FIELDS)
    )
    return _explode_legs(reports_df, vocabulary, LEG_FIELDS)


def extract_open_legs(
    raw: DataFrame,
    names: tuple[str, ...] = LEG_FIELDS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    **extra_readers: Reader,
) -> DataFrame:
    """Return the ``leg_table`` rows for the current reports of open trades.

    Each row has the named fields, plus a column for each of ``extra_readers`` applied to the leg.
    """
    section_readers = _leg_section_readers(vocabulary, names, **extra_readers)
    trades_df = current_reports(raw, STATUS_FIELDS, vocabulary, **section_readers)
    return _explode_legs(trades_df.where(is_open()), vocabulary, names, *extra_readers)


def build_identifier_table(
    raw: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build an identifier-to-trade cross-reference, counting the reports with each identifier."""
    base_path = vocabulary.here
    block_reader = struct_of(
        issuer=first(base_path / "issuer"),
        ids=each(
            base_path / "tradeId",
            struct_of(scheme=attribute("tradeIdScheme"), text=OWN_TEXT),
        ),
    )

    def extract_identifiers(block: Column) -> Column:
        return F.transform(
            block["ids"],
            lambda identifier: F.struct(
                identifier["scheme"].alias("id_scheme"),
                trim_to_null(identifier["text"]).alias("id_value"),
                trim_to_null(block["issuer"]).alias("issuer"),
            ),
        )

    distinct_identifiers = F.array_distinct(
        F.flatten(F.transform("blocks", extract_identifiers))
    )
    return (
        reports(
            raw,
            ["trade_id"],
            vocabulary,
            blocks=each(vocabulary.identifiers, block_reader),
        )
        .select("row_id", "trade_id", F.inline(distinct_identifiers))
        .dropna(subset=["trade_id", "id_value"])
        .groupBy("trade_id", "id_scheme", "id_value", "issuer")
        .agg(F.count("*").alias("report_count"), F.min("row_id").alias("first_row_id"))
    )


def count_reporting_obligations(
    raw: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count the trades each party must report, by regime and supervisory body."""
    base_path = vocabulary.here
    regime_reader = struct_of(
        name=first(base_path / "name"),
        bodies=each(base_path / "supervisorRegistration/supervisoryBody"),
    )
    block_reader = struct_of(
        role=_href_reader(vocabulary, "partyReference"),
        regimes=each(base_path / "reportingRegime", regime_reader),
    )
    section_readers = {
        "blocks": each(vocabulary.information, block_reader),
        "parties": _parties_reader(vocabulary),
    }
    return (
        _with_party_index(current_reports(raw, [], vocabulary, **section_readers))
        .select("trade_id", "roles", "codes", F.inline("blocks"))
        .select("trade_id", _party_code(F.col("role")).alias("party_code"), "regimes")
        .select("trade_id", "party_code", F.inline("regimes"))
        .select("*", F.explode_outer("bodies").alias("body"))
        .groupBy(
            "party_code",
            trim_to_null(F.col("name")).alias("regime"),
            trim_to_null(F.col("body")).alias("supervisor"),
        )
        .agg(F.count_distinct("trade_id").alias("trade_count"))
    )


def notional_steps_reader(vocabulary: Vocabulary) -> Reader:
    """Return a reader for the raw ``day`` and ``value`` text of each notional step in a leg."""
    base_path = vocabulary.here
    step_reader = struct_of(
        day=first(base_path / "stepDate"), value=first(base_path / "stepValue")
    )
    return each(base_path / NOTIONAL_SCHEDULE / "step", step_reader)


def build_notional_periods(
    raw: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Convert the step schedules of each trade's current legs to periods with effective notionals.

    Steps may appear in any order. If valid steps share a date, the last in document order is used.
    """
    fields = vocabulary.leg_fields(vocabulary.here)
    leg_reader = struct_of(
        initial=first(fields["notional"].path),
        end_date=first(fields["end_date"].path),
        steps=notional_steps_reader(vocabulary),
    )
    steps_df = (
        current_reports(raw, [], vocabulary, legs=each(vocabulary.legs, leg_reader))
        .select("trade_id", F.posexplode("legs").alias("place", "leg"))
        .select("*", F.posexplode("leg.steps").alias("step_place", "step"))
        .select(
            "trade_id",
            (F.col("place") + 1).alias("leg_position"),
            fields["notional"].value(F.col("leg.initial")).alias("initial"),
            fields["end_date"].value(F.col("leg.end_date")).alias("end_date"),
            "step_place",
            as_date(trim_to_null(F.col("step.day"))).alias("period_start"),
            as_amount(trim_to_null(F.col("step.value"))).alias("notional"),
        )
        .dropna(subset=["period_start", "notional"])
        .groupBy("trade_id", "leg_position", "initial", "end_date", "period_start")
        .agg(F.max_by("notional", "step_place").alias("notional"))
    )
    # Each window partition is one leg of one document, and rows are already partitioned by trade.
    leg_window = Window.partitionBy("trade_id", "leg_position").orderBy("period_start")
    previous_notional = F.coalesce(F.lag("notional").over(leg_window), "initial")
    return steps_df.select(
        "trade_id",
        "leg_position",
        "period_start",
        F.coalesce(F.lead("period_start").over(leg_window), "end_date").alias(
            "period_end"
        ),
        "notional",
        (F.col("notional") - previous_notional).alias("notional_change"),
    )

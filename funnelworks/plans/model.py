"""Warehouse table definitions and their dependencies on the raw extracts and on each other."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.keywords import CHANNEL_RULES, REASON_RULES, Rules
from funnelworks.operators import economics, funnels, staging, star
from funnelworks.operators.rule_table import RuleTable, load_rules
from funnelworks.operators.rules import with_channel_group
from funnelworks.operators.skew import HotKeys, hot_keys
from funnelworks.settings import DEFAULT_DEAL_VALUE, DealValue
from funnelworks.sources.extracts import CatalogSource, FolderSource, open_source
from funnelworks.sources.scratch import materialize
from funnelworks.sources.store import Store


@dataclass(frozen=True)
class Model:
    """The warehouse tables for one source, exposed as lazy DataFrames: `model["fact_lead"]`.

    Tables supplied in `given` or stored in `warehouse` are reused, so reports need not restage the
    extracts. All others are derived from their inputs using the model's rules. With `strict`,
    deriving a table fails on an unparseable date. Each DataFrame is memoized, so the model keeps
    returning the table as of its first access.
    """

    spark: SparkSession
    source: str
    warehouse: Store | None = None
    strict: bool = False
    channel_rules: Rules | RuleTable = CHANNEL_RULES
    reason_rules: Rules | RuleTable = REASON_RULES
    value: DealValue = DEFAULT_DEAL_VALUE
    keep_repeats: bool = False
    stand_ins: Mapping[str, str] = field(default_factory=dict)
    given: Mapping[str, DataFrame] = field(default_factory=dict, repr=False)
    unused_lead_columns: tuple[str, ...] = ()
    _raw: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _tables: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @cached_property
    def extracts(self) -> FolderSource | CatalogSource:
        """The folder or catalog source that provides the raw tables."""
        return open_source(self.spark, str(self.source))

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.given:
            return self.given[table]
        if table not in self._tables:
            is_stored = self._is_stored(table)
            self._tables[table] = (
                self.warehouse.read(table) if is_stored else self.derive(table)
            )
        return self._tables[table]

    def derive(self, table: str) -> DataFrame:
        """Compute a table from its inputs, even if it is already stored."""
        return _TABLE_BUILDERS[table](self)

    def raw(self, table: str) -> DataFrame:
        """Read a raw table from the source."""
        if table not in self._raw:
            self._raw[table] = self.extracts.read(self.stand_ins.get(table, table))
        return self._raw[table]

    def stamp(self, table: str) -> str:
        """Return a fingerprint for detecting changes to a raw table or its override."""
        resolved_table = self.stand_ins.get(table, table)
        return f"{resolved_table}:{self.extracts.stamp(resolved_table)}"

    def opportunities(self) -> DataFrame:
        """Return the opportunity fact with `channel_group` added."""
        return with_channel_group(self["fact_opportunity"], self.channel_rules)

    def opportunity_details(self) -> DataFrame:
        """Return `opportunities` plus the staged and typed columns that the fact omits."""
        conformed_df = star.conform_opportunities(
            self["stg_opportunities"], self.reason_rules
        )
        return with_channel_group(conformed_df, self.channel_rules)

    def ids(self, table: str, *columns: str) -> DataFrame:
        """Select columns that staging leaves unchanged, avoiding the cost of deduplication."""
        staged_table = f"stg_{table}"
        return (
            self[staged_table] if self._is_ready(staged_table) else self.raw(table)
        ).selectExpr(*columns)

    def links(self) -> DataFrame:
        """Return each `lead_id` with its converted `opportunity_id`. May contain duplicates."""
        return self.ids(
            "leads", "lead_id", "converted_opportunity_id AS opportunity_id"
        )

    def hot(self, table: str, column: str) -> HotKeys:
        """Return a raw ID column's hot keys: the values with too many rows for one task."""
        return hot_keys(self.ids(table, column), column)

    def reading(self, **overrides: str) -> "Model":
        """Return a copy with the given raw tables overridden, e.g. by a later extract."""
        return replace(self, stand_ins={**self.stand_ins, **overrides})

    def with_rule_table(self, rules: DataFrame | None = None) -> "Model":
        """Return a copy that classifies text by a rule table only, by default `keyword_rules`."""
        rules = self.raw("keyword_rules") if rules is None else rules
        channel_rules, reason_rules = (
            load_rules(rules, rule_set) for rule_set in ("channel", "reason")
        )
        return self._copy(channel_rules=channel_rules, reason_rules=reason_rules)

    def using(self, **tables: DataFrame) -> "Model":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return self._copy(given={**self.given, **tables})

    def with_repeats(self) -> "Model":
        """Return a copy that may skip deduplication, for results that duplicates cannot affect.

        Deduplication reads, parses and shuffles every column, even if only a few are selected.
        """
        return self._copy(keep_repeats=True)

    def for_facts(self) -> "Model":
        """Return a copy with the same tables, for jobs that only use leads through the lead fact.

        It deduplicates leads without shuffling the detail columns that the fact omits.
        """
        return self._copy(unused_lead_columns=staging.LEAD_DETAIL_COLUMNS)

    def sharing(self, table: str) -> "Model":
        """Return a model with `table` materialized once, for jobs that read it repeatedly."""
        return (
            self
            if self._is_ready(table)
            else self.using(**{table: materialize(self[table])})
        )

    def _copy(self, **changes: object) -> "Model":
        model = replace(self, **changes)
        model._raw.update(self._raw)
        return model

    def _stage_leads(self) -> DataFrame:
        if self.keep_repeats:
            return staging.parse_leads(self.raw("leads"), self.strict)
        return staging.stg_leads(
            self.raw("leads"), self.strict, self.unused_lead_columns
        )

    def _stage_opportunities(self) -> DataFrame:
        stage_fn = (
            staging.parse_opportunities
            if self.keep_repeats
            else staging.stg_opportunities
        )
        return stage_fn(self.raw("opportunities"), self.strict)

    def _is_ready(self, table: str) -> bool:
        return table in self.given or self._is_stored(table)

    def _is_stored(self, table: str) -> bool:
        return self.warehouse is not None and self.warehouse.exists(table)


# A job's source is either the location of the raw tables or a preconfigured model.
Source = str | Model


def open_model(spark: SparkSession, source: Source, strict: bool = False) -> Model:
    """Return the model for a job's source."""
    model = source if isinstance(source, Model) else Model(spark, source)
    return replace(model, strict=True) if strict else model


_TABLE_BUILDERS: dict[str, Callable[[Model], DataFrame]] = {
    "stg_leads": Model._stage_leads,
    "stg_opportunities": Model._stage_opportunities,
    "stg_advertising": lambda m: staging.stg_advertising(
        m.raw("expenses_advertising"), m.strict
    ),
    "stg_compensation": lambda m: staging.stg_compensation(
        m.raw("expenses_salary_and_commissions"), m.strict
    ),
    "typed_leads": lambda m: staging.typed_leads(m["stg_leads"], m.strict),
    "typed_opportunities": lambda m: staging.typed_opportunities(
        m["stg_opportunities"], m.strict
    ),
    "monthly_spend": lambda m: staging.monthly_spend(
        m["stg_advertising"], m["stg_compensation"]
    ),
    "dim_channel": lambda m: star.dim_channel(
        m.with_repeats()["typed_opportunities"], m.channel_rules
    ),
    "dim_reason": lambda m: star.dim_reason(
        m.with_repeats()["typed_opportunities"], m.reason_rules
    ),
    "fact_lead": lambda m: star.fact_lead(m["typed_leads"]),
    "fact_opportunity": lambda m: star.fact_opportunity(
        m["typed_opportunities"], m.reason_rules
    ),
    "fact_spend": lambda m: star.fact_spend(m["monthly_spend"]),
    "funnel_daily": lambda m: funnels.funnel_daily(m.opportunities()),
    "cac_ltv": lambda m: economics.cac_ltv(
        m.opportunities(), m["fact_lead"], m["fact_spend"], m.value
    ),
}

# Tables in build order. Each table depends only on earlier layers, never on its own layer.
LAYERS = {
    "staged": ("stg_leads", "stg_opportunities", "stg_advertising", "stg_compensation"),
    "typed": ("typed_leads", "typed_opportunities", "monthly_spend"),
    "conformed": (
        "dim_channel",
        "dim_reason",
        "fact_lead",
        "fact_opportunity",
        "fact_spend",
    ),
    "marts": ("funnel_daily", "cac_ltv"),
}
TABLES = tuple(table for layer in LAYERS.values() for table in layer)

# Tables that do not depend on opportunities, and so are the same for every opportunity extract.
LEAD_AND_SPEND_TABLES = (
    "stg_leads",
    "typed_leads",
    "fact_lead",
    "stg_advertising",
    "stg_compensation",
    "monthly_spend",
    "fact_spend",
)

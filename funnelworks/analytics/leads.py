"""Lead volume, sales follow-up and conversion reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import DEMO_HELD, DEMO_SET, WON
from funnelworks.functions.parsing import label, local_time
from funnelworks.functions.sqltext import literal, literals
from funnelworks.operators.frames import (
    derive,
    project,
    union_by_name,
    summarize,
    build_sum_measures,
)
from funnelworks.operators.ranking import top_n_per_group
from funnelworks.operators.sequences import with_running_total
from funnelworks.operators.skew import HotKeys, salted_join
from funnelworks.plans.model import Model, Source, open_model
from funnelworks.quality.grain import get_latest_leads
from funnelworks.settings import EXTRACT_DATE, DealValue
from funnelworks.sources.schemas import LIST_COLUMNS

OPEN_STATUSES = ("NEW", "WORKING", "NURTURE")
BASELINE_WEEKS = 8

FORM_MONTH = "trunc(form_submission_date, 'month') AS month"


def with_win_flag(
    leads: DataFrame, fact: DataFrame, hot_links: HotKeys | None = None
) -> DataFrame:
    """Add a `won` column: true if the lead's opportunity has a won row, otherwise null."""
    won_ids = project(
        fact.filter(WON), converted_opportunity_id="opportunity_id"
    ).distinct()
    win_flags = derive(won_ids, won="true")
    return salted_join(
        leads, win_flags, ["converted_opportunity_id"], "left", hot_links
    )


def build_cohort_funnel(leads: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the leads reaching each funnel step, by submission month and decision-maker contact.

    Leads are pre-aggregated per opportunity, so one with many leads does not skew the join.
    """
    steps = {
        "with_opportunity": "true",
        "demos_set": DEMO_SET,
        "demos_held": DEMO_HELD,
        "closed_won": WON,
    }
    step_flags = summarize(
        fact,
        "opportunity_id",
        **{step: f"bool_or({cond})" for step, cond in steps.items()},
    )
    lead_counts = summarize(
        leads,
        "converted_opportunity_id AS opportunity_id",
        FORM_MONTH,
        "connected_with_dm",
        lead_rows="count(*)",
    )
    cohorts = summarize(
        lead_counts.join(step_flags, "opportunity_id", "left"),
        "month",
        "connected_with_dm",
        leads="sum(lead_rows)",
        **{step: f"sum(if({step}, lead_rows, 0))" for step in steps},
    )
    return derive(cohorts, lead_to_win_rate="closed_won / leads")


def conversion_by_tag(flagged_leads: DataFrame) -> DataFrame:
    """Count conversions and wins per list-column tag, from staged leads with a win flag."""
    unpivoted = flagged_leads.unpivot(
        ["converted_opportunity_id", "won", "predicted_sales"],
        LIST_COLUMNS,
        "list_name",
        "items",
    )
    tag_expr = f"explode(array_distinct(transform(items, item -> {label('item')})))"
    return summarize(
        derive(unpivoted, tag=tag_expr).filter("tag <> ''"),
        "list_name",
        "tag",
        leads="count(*)",
        converted="count(converted_opportunity_id)",
        won="count(won)",
        win_rate="count(won) / count(*)",
        avg_predicted_sales="avg(predicted_sales)",
    )


def compute_sales_deciles(flagged_leads: DataFrame, deal_value: DealValue) -> DataFrame:
    """Compute exact deciles of non-null predicted sales, from staged leads with a win flag.

    A lead's decile depends on how many leads have strictly lower values, so ties share a decile.
    """
    counts_by_sales = summarize(
        flagged_leads.filter("predicted_sales IS NOT NULL"),
        "predicted_sales",
        leads="count(*)",
        converted="count(converted_opportunity_id)",
        won="count(won)",
    )
    return summarize(
        with_running_total(counts_by_sales, ["predicted_sales"], "leads"),
        "int(1 + 10 * (running - leads) DIV total) AS decile",
        **build_sum_measures("leads"),
        min_sales="min(predicted_sales)",
        max_sales="max(predicted_sales)",
        avg_ltv_12m=f"sum(leads * {deal_value.lifetime_value('predicted_sales')}) / sum(leads)",
        **build_sum_measures("converted", "won"),
    )


def summarize_response_times(staged_leads: DataFrame) -> DataFrame:
    """Summarize contact attempts and outcomes by form month and time to first call or text."""
    contact_times = (
        f"{local_time('first_sales_call_date')}, {local_time('first_text_sent_date')}"
    )
    count_columns = ("sales_call_count", "sales_text_count", "sales_email_count")
    submissions = derive(
        staged_leads.filter("form_submission_date IS NOT NULL"),
        delay=f"datediff(date(least({contact_times})), form_submission_date)",
        attempts=" + ".join(
            f"coalesce(double({column}), 0)" for column in count_columns
        ),
    )
    bucket_expr = """CASE
        WHEN delay IS NULL THEN 'never'
        WHEN delay < 0 THEN 'before_form'
        WHEN delay = 0 THEN 'same_day'
        WHEN delay = 1 THEN 'next_day'
        WHEN delay <= 7 THEN 'within_week'
        ELSE 'later'
    END"""
    return summarize(
        submissions,
        FORM_MONTH,
        f"{bucket_expr} AS bucket",
        leads="count(*)",
        meetings=f"count({local_time('first_meeting_booked_date')})",
        converted="count(converted_opportunity_id)",
        conversion_rate="count(converted_opportunity_id) / count(*)",
        avg_attempts="avg(attempts)",
    )


def detect_volume_anomalies(leads: DataFrame, as_of: date) -> DataFrame:
    """Compare daily form submissions with the same-weekday median of the previous eight weeks."""
    submissions = leads.filter(f"form_submission_date <= {literal(as_of)}")
    counts = summarize(
        submissions, "unix_date(form_submission_date) AS day", leads="count(*)"
    )
    date_spine = summarize(
        counts, days=f"sequence(min(day), unix_date({literal(as_of)}))"
    )
    daily = summarize(
        union_by_name(counts, project(date_spine, day="explode(days)")),
        "day",
        **build_sum_measures("leads"),
    )
    window = f"""OVER (PARTITION BY pmod(day, 7) ORDER BY day
        ROWS BETWEEN {BASELINE_WEEKS} PRECEDING AND 1 PRECEDING)"""
    median = f"if(count(*) {window} = {BASELINE_WEEKS}, percentile(leads, 0.5) {window}, NULL)"
    with_baseline = project(
        daily, "date_from_unix_date(day) AS dt", "leads", baseline=median
    )
    flag_expr = """CASE
        WHEN leads > 2 * baseline THEN 'spike'
        WHEN leads < baseline / 2 THEN 'drop'
        WHEN baseline IS NOT NULL THEN 'normal'
    END"""
    return derive(with_baseline, flag=flag_expr)


def build_call_list(
    latest_leads: DataFrame,
    deal_value: DealValue,
    as_of: date,
    idle_days: int,
    size: int,
) -> DataFrame:
    """Return the highest-value unconverted leads with no recent activity, per open status."""
    open_leads = latest_leads.filter(
        f"converted_opportunity_id IS NULL AND status IN ({literals(OPEN_STATUSES)})"
    )
    last_activity = "date(coalesce(last_sales_activity_ts, form_submission_ts))"
    with_idle_days = derive(
        open_leads, idle_days=f"datediff({literal(as_of)}, {last_activity})"
    )
    stale = with_idle_days.filter(f"idle_days IS NULL OR idle_days >= {idle_days:d}")
    return project(
        top_n_per_group(
            stale, ["status"], "predicted_sales DESC, lead_id", size, "list_rank"
        ),
        "status",
        "list_rank",
        "lead_id",
        "idle_days",
        est_ltv_12m=deal_value.lifetime_value("predicted_sales"),
    )


def lead_cohort_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Track monthly lead cohorts through opportunity, demo and win."""
    model = open_model(spark, source)
    return build_cohort_funnel(
        model["fact_lead"], model.with_repeats()["fact_opportunity"]
    )


def conversion_by_lead_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Report lead conversions and wins by cuisine, delivery marketplace and ordering tool."""
    return conversion_by_tag(
        _load_leads_with_win_flag(open_model(spark, source), *LIST_COLUMNS)
    )


def lead_value_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Report lifetime value and wins by predicted sales decile."""
    model = open_model(spark, source)
    return compute_sales_deciles(_load_leads_with_win_flag(model), model.value)


def speed_to_lead(spark: SparkSession, source: Source) -> DataFrame:
    """Report contact attempts, meetings and conversions by lead response time."""
    return summarize_response_times(open_model(spark, source)["stg_leads"])


def lead_volume_anomalies(
    spark: SparkSession, source: Source, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Flag days with more than twice or less than half the baseline number of form submissions."""
    return detect_volume_anomalies(open_model(spark, source)["fact_lead"], as_of)


def stale_lead_call_list(
    spark: SparkSession,
    source: Source,
    as_of: date = EXTRACT_DATE,
    idle_days: int = 30,
    size: int = 100,
) -> DataFrame:
    """List the highest-value stale leads in each open status, for reps to call."""
    model = open_model(spark, source).with_repeats()
    return build_call_list(
        get_latest_leads(model["typed_leads"]), model.value, as_of, idle_days, size
    )


def _load_leads_with_win_flag(model: Model, *columns: str) -> DataFrame:
    join_key = "converted_opportunity_id"
    leads = model["stg_leads"].selectExpr(
        "lead_id", join_key, "predicted_sales", *columns
    )
    return with_win_flag(
        leads, model.with_repeats()["fact_opportunity"], model.hot("leads", join_key)
    )

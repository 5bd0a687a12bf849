"""Loss reason analysis and account win-backs."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import CLOSED, LOST, WON
from funnelworks.operators.frames import derive, project, summarize, with_grand_totals
from funnelworks.operators.ranking import top_n_per_group
from funnelworks.operators.rules import in_period
from funnelworks.operators.skew import HotKeys, salted_join
from funnelworks.plans.model import Source, open_model
from funnelworks.settings import REPORTING_PERIOD, Period

# Match runs of at least four letters, in any script. Shorter words are mostly stop words.
_NOTE_TERMS = (
    r"array_distinct(regexp_extract_all(lower(closed_lost_notes_c), r'\p{L}{4,}+', 0))"
)


def compute_loss_shares(fact: DataFrame, period: Period) -> DataFrame:
    """Compute the count and share of a period's losses per reason group."""
    losses = in_period(fact.filter(LOST), "close_date", period)
    reason_counts = summarize(losses, "loss_reason_group", closed_lost="count(*)")
    with_totals = with_grand_totals(reason_counts, losses="sum(closed_lost)")
    return project(
        with_totals, "loss_reason_group", "closed_lost", share="closed_lost / losses"
    )


def get_top_note_terms(details: DataFrame, size: int) -> DataFrame:
    """Return each reason group's most frequent terms and its share of the notes with each term."""
    terms = project(
        details.filter(LOST), "loss_reason_group", term=f"explode({_NOTE_TERMS})"
    )
    term_counts = summarize(terms, "loss_reason_group", "term", notes="count(*)")
    shares = derive(
        term_counts, group_share="notes / sum(notes) OVER (PARTITION BY term)"
    )
    ranked = top_n_per_group(
        shares, ["loss_reason_group"], "notes DESC, term", size, "term_rank"
    )
    return ranked.selectExpr(
        "loss_reason_group", "term", "term_rank", "notes", "group_share"
    )


def find_win_backs(fact: DataFrame, hot_accounts: HotKeys | None = None) -> DataFrame:
    """Return won rows whose account lost a deal on an earlier date, with the latest such loss.

    To avoid a many-to-many join of wins to losses, each win is joined to a timeline with one row
    per account and close date.
    """
    keys = ["account_id", "close_date"]
    closed = fact.filter(
        f"{CLOSED} AND account_id IS NOT NULL AND close_date IS NOT NULL"
    )
    daily_losses = summarize(
        closed,
        *keys,
        losses=f"count_if({LOST})",
        reason=f"min(if({LOST}, loss_reason_group, NULL))",
    )
    prior_days_window = """OVER (PARTITION BY account_id ORDER BY close_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    timeline = project(
        daily_losses,
        *keys,
        earlier_losses=f"sum(losses) {prior_days_window}",
        last_loss_date=f"max(if(losses > 0, close_date, NULL)) {prior_days_window}",
        last_loss_reason_group=f"last(reason, true) {prior_days_window}",
    )
    wins = closed.filter(WON).select(*keys, "opportunity_id")
    return project(
        salted_join(
            wins, timeline.filter("earlier_losses > 0"), keys, "inner", hot_accounts
        ),
        "account_id",
        "opportunity_id",
        "close_date",
        "earlier_losses",
        "last_loss_date",
        "last_loss_reason_group",
        days_between="datediff(close_date, last_loss_date)",
    )


def loss_reasons_counted_once(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report the count and share of a period's losses per reason group, without double counting."""
    return compute_loss_shares(open_model(spark, source)["fact_opportunity"], period)


def loss_note_terms(spark: SparkSession, source: Source, size: int = 20) -> DataFrame:
    """List the most frequent terms in reps' closed-lost notes per loss reason group."""
    return get_top_note_terms(open_model(spark, source).opportunity_details(), size)


def account_win_backs(spark: SparkSession, source: Source) -> DataFrame:
    """Find wins at previously lost accounts, with the reason for and days since the last loss."""
    model = open_model(spark, source)
    return find_win_backs(
        model["fact_opportunity"], model.hot("opportunities", "account_id")
    )

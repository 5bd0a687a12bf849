"""Run jobs with exact results alongside their reference SQL and check their physical plans."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelworks.jobs import all_jobs
from funnelworks.operators.skew import ROWS_PER_TASK_SETTING
from funnelworks.statements import build_statement, list_statement_names
from tests.comparison import run_sql
from tests.plans import recorded_plans

STATEMENT_BY_JOB = {
    **{name: name for name in all_jobs() if name in list_statement_names()},
    "stream_stg_leads": "stg_leads",
    "stream_funnel_daily": "funnel_daily",
    "stream_won_deal_value": "linked_deal_values",
    "stream_current_opportunities": "current_opportunities",
    "stream_feed_quality": "feed_quality",
}

# The edge-case ("awkward") dataset simulates large inputs with a low hot-key threshold and automatic
# broadcast joins disabled. Its session also uses a time zone with DST and non-ANSI casts.
SETTINGS = {
    "sample": {},
    "awkward": {
        ROWS_PER_TASK_SETTING: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ansi.enabled": "false",
    },
    "empty": {},
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def results(request, new_session, data_dir, awkward, empty):
    """Run all selected jobs concurrently, since a single small job leaves most cores idle."""
    sources = {"sample": str(data_dir / "sf0.001"), "awkward": awkward, "empty": empty}

    def run_job(dataset, job):
        session = new_session(SETTINGS[dataset])
        with recorder.of(session) as plans:
            result_df = all_jobs()[job](session, sources[dataset])
            plans.add(result_df)
        expected = run_sql(sources[dataset], build_statement(STATEMENT_BY_JOB[job]))
        return result_df, result_df.collect(), expected, plans

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["tables"], test.callspec.params["job"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    with recorded_plans() as recorder:
        yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("job", "column", "scans"),
    [
        # Only deduplication reads the opportunity notes and lead email count columns.
        ("qa_report", "closed_lost_notes_c", 1),
        ("qa_held_all_grains", "closed_lost_notes_c", 1),
        ("qa_held_all_grains", "form_submission_date", 0),
        ("mart_reconciliation", "closed_lost_notes_c", 1),
        ("mart_reconciliation", "sales_email_count", 1),
        ("customer_identity_groups", "lead_id", 1),
        ("customer_identity_groups", "account_id", 1),
    ],
)
@pytest.mark.parametrize("tables", ["awkward"])
def test_raw_table_is_staged_at_most_once(results, tables, job, column, scans):
    *_, plans = results[tables, job].result()
    assert plans.scans_of(column) == scans

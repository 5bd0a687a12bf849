"""Customer identity resolution across leads, opportunities and accounts."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.components import connected_components
from funnelworks.operators.frames import project, union_by_name, summarize_by_id
from funnelworks.operators.skew import salted_join
from funnelworks.plans.model import Source, open_model
from funnelworks.sources.scratch import materialize


def resolve_identities(lead_links: DataFrame, account_links: DataFrame) -> DataFrame:
    """Label each id with the smallest `kind:id` in its connected component and the component size.

    The inputs pair an `opportunity_id` with a `lead_id` and an `account_id` respectively. Every
    edge ends at an opportunity, so each id can be represented by its smallest opportunity id, its
    `anchor`. Only the few ids with multiple opportunities connect anchors, so the connected
    components search runs on those edges alone.
    """
    edges = union_by_name(
        _build_edges(lead_links, "lead"), _build_edges(account_links, "account")
    )
    edges = materialize(edges.distinct())
    nodes = materialize(
        summarize_by_id(
            edges, "node", anchor="min(deal)", ties="min(deal) <> max(deal)"
        )
    )
    cross_edges = salted_join(
        edges.filter("node <> deal"), nodes.filter("ties"), ["node"], "inner"
    )
    components = connected_components(
        project(cross_edges.filter("deal <> anchor"), a="anchor", b="deal")
    )

    node_anchors = project(nodes, "node", anchor="coalesce(anchor, node)")
    labelled = salted_join(
        node_anchors, components.toDF("anchor", "component"), ["anchor"], "left"
    )
    members = materialize(
        project(labelled, "node", component="coalesce(component, anchor)")
    )
    groups = summarize_by_id(
        members, "component", group_key="min(node)", group_size="count(*)"
    )
    return project(
        salted_join(members, groups, ["component"], "inner"),
        "substring_index(node, ':', 1) AS node_kind",
        "substring(node, instr(node, ':') + 1) AS node_id",
        "group_key",
        "group_size",
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group leads, opportunities and accounts that are directly or transitively linked."""
    model = open_model(spark, source)
    account_links = model.ids("opportunities", "account_id", "opportunity_id")
    return resolve_identities(model.links(), account_links)


def _build_edges(links: DataFrame, kind: str) -> DataFrame:
    """Emit a `node` row for each endpoint of a link, with the link's opportunity as `deal`."""
    opp_node = "'opportunity:' || opportunity_id"
    edges = project(
        links, node=f"explode(array('{kind}:' || {kind}_id, {opp_node}))", deal=opp_node
    )
    return edges.filter("node IS NOT NULL")

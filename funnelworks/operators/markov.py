"""Absorption probabilities for a Markov chain built from observed transitions.

A small chain is solved as one linear system. A large one is first reduced by exact state
elimination, which redirects a state's incoming transitions to its successors. Each iteration
eliminates all states that create fewer new transitions than their neighbors would, so rare stage
names are removed immediately and a long chain shrinks by a third. The number of iterations does
not depend on how often a walk cycles.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np
from pyspark.sql import DataFrame

from funnelworks.functions.sqltext import literal, literals
from funnelworks.operators.frames import (
    create_literal_df,
    project,
    union_by_name,
    summarize,
)
from funnelworks.operators.skew import salted_join
from funnelworks.sources.scratch import materialize

# Maximum states in the linear system. This also caps its transitions at about the square of that.
MAX_DIRECT_STATES = 500


def compute_absorption_probabilities(
    transitions: DataFrame, target: str, max_direct_states: int = MAX_DIRECT_STATES
) -> DataFrame:
    """Return each `state` that can reach `target`, with its absorption probability as `chance`.

    `transitions` has one row per `origin` and `destination`, with the observed count in `times`.
    Null is a valid state. A walk ends at the target or at a state with no outgoing transitions.
    """
    # Prefix state names so null can be encoded as an empty string and matched by equi-joins.
    encoded_states = {
        endpoint: f"coalesce(':' || {endpoint}, '')"
        for endpoint in ("origin", "destination")
    }
    target = f":{target}"
    transitions = _normalize_transitions(
        project(transitions, **encoded_states, share="times").filter(
            f"origin <> {literal(target)}"
        )
    )

    eliminated_exits = []
    while (
        states := transitions.select("origin").distinct()
    ).count() > max_direct_states:
        eliminated_exits.append(
            materialize(
                _select_elimination_exits(transitions, seed=len(eliminated_exits))
            )
        )
        transitions = _normalize_transitions(
            _eliminate_states(transitions, eliminated_exits[-1])
        )

    # Collapse all non-target terminal states into one to keep the collected result small.
    active_states = literals([target, *(origin for (origin,) in states.collect())])
    destination_expr = f"if(destination IN ({active_states}), destination, NULL) AS end"
    solution = solve_chain(
        summarize(
            transitions, "origin", destination_expr, share="sum(share)"
        ).collect(),
        target,
    )
    probabilities = create_literal_df(
        transitions.sparkSession,
        [*solution.items(), (target, 1.0)],
        origin="STRING",
        chance="DOUBLE",
    )
    for exits in reversed(eliminated_exits):
        successor_probabilities = probabilities.withColumnRenamed(
            "origin", "destination"
        )
        joined = salted_join(exits, successor_probabilities, ["destination"], "inner")
        origin_probabilities = summarize(
            joined, "origin", chance="least(sum(share * chance), 1)"
        )
        probabilities = materialize(union_by_name(probabilities, origin_probabilities))
    decoded_state = "if(origin = '', NULL, substring(origin, 2)) AS state"
    return probabilities.filter(f"origin <> {literal(target)}").selectExpr(
        decoded_state, "chance"
    )


def solve_chain(
    transitions: Iterable[tuple[Hashable, Hashable, float]], target: Hashable
) -> dict[Hashable, float]:
    """Compute absorption probabilities for a small chain in memory.

    `transitions` holds (origin, destination, weight) tuples, none of which may start at `target`.
    """
    outgoing_weight = defaultdict(int)
    incoming = defaultdict(list)
    for origin, destination, weight in transitions:
        outgoing_weight[origin] += weight
        incoming[destination].append((origin, weight))

    # Exclude states that cannot reach the target, as they could make the system singular.
    state_index, stack = {target: 0}, [target]
    while stack:
        for origin, _ in incoming[stack.pop()]:
            if origin not in state_index:
                state_index[origin] = len(state_index)
                stack.append(origin)

    coefficients = np.eye(len(state_index))
    for destination, column in state_index.items():
        for origin, weight in incoming[destination]:
            coefficients[state_index[origin], column] -= (
                weight / outgoing_weight[origin]
            )
    probabilities = (
        np.linalg.solve(coefficients, np.eye(len(state_index), 1)).clip(0, 1).ravel()
    )
    return {
        state: float(probabilities[row]) for state, row in state_index.items() if row
    }


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Normalize `share` to sum to 1 per origin and materialize the result.

    Self-loops are dropped because they only delay absorption.
    """
    without_self_loops = transitions.filter("origin <> destination")
    weights = materialize(
        summarize(without_self_loops, "origin", "destination", weight="sum(share)")
    )
    totals = summarize(weights, "origin", total="sum(weight)")
    joined = salted_join(weights, totals, ["origin"], "inner")
    return materialize(project(joined, "origin", "destination", share="weight / total"))


def _select_elimination_exits(transitions: DataFrame, seed: int) -> DataFrame:
    """Return the outgoing transitions of states cheaper to eliminate than all their neighbors."""
    endpoints = transitions.selectExpr(
        "stack(2, origin, true, destination, false) AS (state, leaves)"
    )
    cost_template = (
        "struct(count_if(leaves) * count_if(NOT leaves), xxhash64({}, state), state)"
    )
    states = summarize(
        endpoints, "state", cost=cost_template.format(seed), open="bool_or(leaves)"
    )
    states = materialize(states.filter("open"))
    with_costs = transitions
    for endpoint in ("origin", "destination"):
        costs = project(states, **{endpoint: "state", f"{endpoint}_cost": "cost"})
        with_costs = materialize(salted_join(with_costs, costs, [endpoint], "inner"))
    higher_cost_states = project(
        with_costs, origin="greatest(origin_cost, destination_cost).state"
    ).distinct()
    return salted_join(transitions, higher_cost_states, ["origin"], "left_anti")


def _eliminate_states(transitions: DataFrame, exits: DataFrame) -> DataFrame:
    """Eliminate the origin states of `exits` from the chain. No two of them may be adjacent."""
    remaining = materialize(
        salted_join(
            transitions, exits.select("origin").distinct(), ["origin"], "left_anti"
        )
    )
    successors = project(
        exits, beyond="destination", onward_share="share", destination="origin"
    )
    return project(
        salted_join(remaining, successors, ["destination"], "left"),
        "origin",
        destination="coalesce(beyond, destination)",
        share="share * coalesce(onward_share, 1)",
    ).filter("share > 0")

"""Markov chain absorption probabilities, computed in Spark regardless of chain size.

Iterative solvers converge slowly on the long paths and cycles created by bot traffic. Those states
have low degree, so they can be eliminated exactly and in parallel: a path of n states takes about
log n passes. The remaining chain is well connected, and GMRES solves it until every residual is
within tolerance. The eliminated states are then recovered by back-substitution.
"""

import numpy as np
from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns, double, to_aliased_columns
from liftworks.sources.scratch import Store, store, temporary_tables

# The two absorbing states. Transient states have non-negative IDs.
WON, LOST = -1, -2

# Eliminating a state adds at most (in-degree - 1) * (out-degree - 1) - 1 transitions.
_MAX_FILL_IN = 4

_TOLERANCE = 1e-11
_INITIAL_RESTART_LENGTH = 30


def compute_absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Return each ``state`` with its probability of absorption in ``WON`` as ``chance``.

    Each transition has a ``state``, a ``target`` and a positive ``weight``. An absorbing state
    must be reachable from every state.
    """
    with temporary_tables(transitions.sparkSession) as store_temp:
        # Self-loops delay absorption but do not change the absorption probabilities.
        transitions, passes = store_temp(transitions.filter("state != target")), []
        while not (
            eliminated := store_temp(
                _select_states_to_eliminate(transitions, len(passes))
            )
        ).isEmpty():
            transitions = store_temp(_eliminate_states(transitions, eliminated))
            passes.append(eliminated)
        solution = _solve_gmres(store_temp(_normalize_weights(transitions)), store_temp)
        for eliminated in reversed(passes):
            solution = store_temp(
                solution.union(_apply_transition(eliminated, solution)).hint(
                    "rebalance"
                )
            )
        return store(
            solution.selectExpr("state", "least(greatest(value, 0), 1) AS chance")
        )


def _normalize_weights(transitions: DataFrame) -> DataFrame:
    totals = transitions.groupBy("state").agg(*to_aliased_columns(total="sum(weight)"))
    return transitions.join(totals, "state").selectExpr(
        "state", "target", "weight / total AS weight"
    )


def _select_states_to_eliminate(transitions: DataFrame, seed: int) -> DataFrame:
    """Return the normalized outgoing transitions of an independent set of low fill-in states."""
    endpoints = transitions.selectExpr("""stack(2, state, int(target >= 0), 0, weight,
                    target, 0, 1, 0D) AS (state, outs, ins, weight)""")
    candidates = (
        endpoints.filter("state >= 0")
        .groupBy("state")
        .agg(
            *to_aliased_columns(
                fill="(sum(ins) - 1) * (sum(outs) - 1)", total="sum(weight)"
            )
        )
        .filter(f"fill <= {_MAX_FILL_IN}")
    )
    conflicts = transitions.join(candidates, "state", "semi").join(
        candidates.selectExpr("state AS target"), "target", "semi"
    )
    excluded_expr = f"if(xxhash64({seed}, state) > xxhash64({seed}, target), state, target) AS state"
    selected = candidates.join(conflicts.selectExpr(excluded_expr), "state", "anti")
    return transitions.join(selected, "state").selectExpr(
        "state", "target", "weight / total AS weight"
    )


def _eliminate_states(transitions: DataFrame, eliminated: DataFrame) -> DataFrame:
    """Remove the states in ``eliminated``, redirecting incoming transitions to their successors.

    No subtraction is involved, so even a cycle traversed a billion times loses no precision.
    """
    successors = eliminated.toDF("target", "beyond", "share")
    return (
        transitions.join(eliminated.select("state").distinct(), "state", "anti")
        .join(successors, "target", "left")
        .selectExpr("state", "coalesce(beyond, target) AS target", "weight", "share")
        .filter("state != target")
        .groupBy("state", "target")
        .agg(*to_aliased_columns(weight="sum(weight * coalesce(share, 1))"))
    )


def _apply_transition(
    transitions: DataFrame, values: DataFrame, prize: int = 1
) -> DataFrame:
    """Return each state's expected ``value`` after one transition, valuing ``WON`` at ``prize``."""
    target_value = f"if(target = {WON}, {prize}, coalesce(value, 0))"
    joined = transitions.join(
        values.selectExpr("state AS target", "value"), "target", "left"
    )
    return joined.groupBy("state").agg(
        *to_aliased_columns(value=f"sum(weight * {target_value})")
    )


def _solve_gmres(transitions: DataFrame, store_temp: Store) -> DataFrame:
    """Solve for the state values with restarted GMRES.

    The restart length doubles whenever a cycle reduces the residual norm less than tenfold.
    """
    values = derive_columns(transitions.select("state").distinct(), value="0D")
    restart_length = _INITIAL_RESTART_LENGTH
    prev_norm = np.inf
    while True:
        next_values = _apply_transition(transitions, values).toDF("state", "ahead")
        residuals = store_temp(
            derive_columns(values.join(next_values, "state"), residual="ahead - value")
        )
        norms = residuals.selectExpr(
            "max(abs(residual))", "sqrt(sum(residual * residual))"
        )
        max_residual, norm = norms.first()
        if max_residual is None or max_residual <= _TOLERANCE:
            return residuals.select("state", "value")
        restart_length = restart_length * (2 if norm > prev_norm / 10 else 1)
        prev_norm = norm
        with_basis = derive_columns(
            residuals, basis=f"array(residual / {double(norm)})"
        )
        values = _run_gmres_cycle(
            transitions, with_basis, norm, restart_length, store_temp
        )


def _run_gmres_cycle(
    transitions: DataFrame,
    states: DataFrame,
    residual_norm: float,
    steps: int,
    store_temp: Store,
) -> DataFrame:
    """Run one GMRES cycle, minimizing the residual over its Krylov subspace.

    Each state's row stores its components of the ``basis`` vectors. Only inner products are
    collected to the driver.
    """
    hessenberg = np.zeros((steps + 1, steps))
    rhs = np.r_[residual_norm, np.zeros(steps)]
    for dim in range(1, steps + 1):
        last_vector = f"basis[{dim - 1}]"
        next_values = _apply_transition(
            transitions, states.selectExpr("state", f"{last_vector} AS value"), prize=0
        )
        joined = states.select("state", "value", "basis").join(
            next_values.toDF("state", "ahead"), "state"
        )
        states = store_temp(derive_columns(joined, image=f"{last_vector} - ahead"))
        inner_products = (f"sum(image * basis[{i}])" for i in range(dim))
        squared_norm, *projections = states.selectExpr(
            "sum(image * image)", *inner_products
        ).first()
        orthogonal_norm = np.sqrt(
            max(squared_norm - np.dot(projections, projections), 0)
        )
        hessenberg[: dim + 1, dim - 1] = *projections, orthogonal_norm
        coefficients = np.linalg.lstsq(hessenberg[:, :dim], rhs)[0]
        has_converged = (
            np.linalg.norm(rhs - hessenberg[:, :dim] @ coefficients) <= _TOLERANCE
        )
        if has_converged or orthogonal_norm**2 <= squared_norm * _TOLERANCE:
            break
        next_vector = f"(image - {_linear_combination_expr(projections)}) / {double(orthogonal_norm)}"
        states = derive_columns(states, basis=f"array_append(basis, {next_vector})")
    return states.selectExpr(
        "state", f"value + {_linear_combination_expr(coefficients)} AS value"
    )


def _linear_combination_expr(coefficients: np.ndarray | list[float]) -> str:
    terms = f"zip_with(basis, array({', '.join(map(double, coefficients))}), (a, b) -> a * b)"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"

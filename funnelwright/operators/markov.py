"""Removal effects in an absorbing Markov chain with any number of states."""

import sys
from collections import deque
from itertools import cycle, islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.operators.reshape import explode_axes
from funnelwright.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of previous search directions to orthogonalise against, and the residual tolerance per counted transition.
_SOLVER_HISTORY_SIZE = 40
_TOLERANCE = 1e-14

# Iteration limit per state, far above what any chain built from complete journeys has needed.
_MAX_ITERATIONS_PER_STATE = 1000


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Return each ``channel`` with its ``journeys``, the ``base_probability`` of conversion and the ``probability_without`` it.

    ``transitions`` counts the ``steps`` from ``previous`` (null at the start of a journey) to ``channel``, how many
    were followed by a conversion (``successes``) and how many were a journey's first visit to the channel
    (``journeys``). Each removal is an independent sparse linear system, so channels are distributed round-robin
    across tasks and the transition counts are replicated to every task.
    """
    transitions = materialize(transitions, "transitions")
    num_channels = transitions.select("channel").distinct().count()
    num_tasks = max(
        1,
        min(
            ceil(num_channels / 4),
            transitions.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    replicated = explode_axes(
        transitions, task=F.sequence(F.lit(0), F.lit(num_tasks - 1))
    ).repartitionById(num_tasks, "task")
    return replicated.groupBy("task").applyInArrow(
        lambda table: _solve_channel_removals(table, num_tasks),
        "channel string, journeys long, base_probability double, probability_without double",
    )


class _MarkovChain:
    """Linear system for each state's conversion probability.

    For each state, visits * probability = successes + the sum of steps * target probability over outgoing transitions.
    """

    def __init__(self, transitions: pa.Table) -> None:
        self.channels = transitions["channel"].unique().sort()
        targets, origins = (
            pc.index_in(transitions[name], self.channels).fill_null(-1).to_numpy()
            for name in ("channel", "previous")
        )
        steps = transitions["steps"].to_numpy()
        has_origin = origins >= 0
        self.visits, self.starts, self.successes, self.journeys = (
            np.bincount(targets, np.asarray(counts))
            for counts in (
                steps,
                steps * ~has_origin,
                transitions["successes"],
                transitions["journeys"],
            )
        )
        self._origins = origins[has_origin]
        self._targets = targets[has_origin]
        self._steps = steps[has_origin]

        sort_order = np.argsort(-self._steps, kind="stable")
        states, first_indices = np.unique(self._origins[sort_order], return_index=True)
        self._likeliest, self._likelihood = np.zeros(len(self.visits), int), np.zeros(
            len(self.visits)
        )
        self._likeliest[states] = self._targets[sort_order[first_indices]]
        self._likelihood[states] = (
            self._steps[sort_order[first_indices]] / self.visits[states]
        )

    def success_from(
        self, initial_guess: np.ndarray, removed_state: int | None = None
    ) -> np.ndarray:
        """Solve for each state's conversion probability using the conjugate residual method.

        Unlike fixed-point iteration, this is not slowed by cycles with a low exit probability. Each state's inflow
        equals its outflow, which makes the system positive definite, so the method converges. Every other iteration
        is preconditioned along the most likely transitions, which resolves a long path of states at once.
        """
        scale = self.visits**-0.5
        probs = initial_guess.copy()
        if removed_state is not None:
            scale[removed_state] = probs[removed_state] = 0
        residual = scale * (self.successes - self._balance(probs))
        history = deque(maxlen=_SOLVER_HISTORY_SIZE)
        for use_preconditioner in islice(
            cycle([True, False]), _MAX_ITERATIONS_PER_STATE * len(probs)
        ):
            if np.abs(residual) @ self.visits**0.5 <= _TOLERANCE * self.visits.sum():
                return probs
            direction = (
                self._looking_ahead(scale * residual, scale > 0)
                if use_preconditioner
                else scale * residual
            )
            matvec = scale * self._balance(direction)
            initial_norm = np.linalg.norm(matvec)
            for prev_direction, prev_matvec in history:
                projection = matvec @ prev_matvec
                direction = direction - projection * prev_direction
                matvec = matvec - projection * prev_matvec
            if (
                norm := np.linalg.norm(matvec)
            ) > use_preconditioner * initial_norm / 1000:
                history.append((direction / norm, matvec / norm))
                step_size = residual @ matvec / norm**2
                probs = probs + step_size * direction
                residual = residual - step_size * matvec
        raise ArithmeticError(
            "the chain's equations do not settle; are the transitions those of whole journeys?"
        )

    def _looking_ahead(self, values: np.ndarray, is_active: np.ndarray) -> np.ndarray:
        """Accumulate probability-weighted values along each state's most likely path, using pointer doubling."""
        successors = self._likeliest
        path_probs = self._likelihood * is_active
        while path_probs.max() > _TOLERANCE:
            values = values + path_probs * values[successors]
            path_probs = path_probs * path_probs[successors]
            successors = successors[successors]
        return values

    def _balance(self, probs: np.ndarray) -> np.ndarray:
        return self.visits * probs - np.bincount(
            self._origins, self._steps * probs[self._targets], len(probs)
        )


def _solve_channel_removals(transitions: pa.Table, num_tasks: int) -> pa.Table:
    chain = _MarkovChain(transitions)
    assigned_states = np.arange(
        transitions["task"][0].as_py(), len(chain.channels), num_tasks
    )
    # For a chain built from complete journeys, the conversion probability equals the observed conversion rate.
    base_prob = chain.successes.sum() / chain.starts.sum()
    base_solution = chain.success_from(np.full(len(chain.channels), base_prob))
    removal_probs = [
        np.average(chain.success_from(base_solution, state), weights=chain.starts)
        for state in assigned_states
    ]
    return pa.table(
        {
            "channel": chain.channels.take(assigned_states),
            "journeys": chain.journeys[assigned_states].astype(np.int64),
            "base_probability": np.full(len(assigned_states), base_prob),
            "probability_without": np.clip(removal_probs, 0, base_prob),
        }
    )

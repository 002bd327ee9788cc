"""The cube method of balanced sampling (Deville and Tillé, 2004), applied to the units within a single task.

``probs`` holds each unit's inclusion probability. The sample is balanced on total word count and number of units.
"""

import numpy as np

# Reserve the largest units for the landing phase, where their rounding errors can offset each other. The flight phase
# can leave two more units undecided.
RESERVED_UNITS = 10
LANDING_UNITS = RESERVED_UNITS + 2
# Landing-phase penalty for selecting one unit too many or too few, as a fraction of the mean word count per unit.
UNIT_COST = 0.1
_TOLERANCE = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the units whose inclusion probability is strictly between 0 and 1."""
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Update ``probs`` until at most ``LANDING_UNITS`` are undecided, preserving both totals and all expected values.

    Three units and two constraints leave one degree of freedom. All triples move along their free direction at once,
    forward or backward until a probability reaches 0 or 1, so each iteration decides a third of the active units.
    """
    probs = probs.astype(float)
    size_order = np.argsort(-sizes, kind="stable")
    active = size_order[is_undecided(probs[size_order])][RESERVED_UNITS:]
    while len(active) >= 3:
        triples = active[: len(active) // 3 * 3].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward = _max_step_size(probs[triples], direction)
        backward = _max_step_size(probs[triples], -direction)
        step = np.where(
            rng.random(len(triples)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = probs[triples] + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
        )
        active = active[is_undecided(probs[active])]
    return probs


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each triple inside the unit cube."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, mean_size: float, rng: np.random.Generator
) -> np.ndarray:
    """Round the few undecided probabilities to 0 or 1, sampling from the roundings with the lowest balancing error."""
    probs = probs.copy()
    undecided = np.flatnonzero(is_undecided(probs))
    roundings = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    errors = roundings - probs[undecided]
    cost = np.abs(errors @ sizes[undecided]) / max(mean_size, 1) + UNIT_COST * np.abs(
        errors.sum(axis=1)
    )
    candidates = roundings[cost <= cost.min() + UNIT_COST]
    likelihood = np.where(candidates, probs[undecided], 1 - probs[undecided]).prod(
        axis=1
    )
    probs[undecided] = rng.choice(candidates, p=likelihood / likelihood.sum())
    return probs

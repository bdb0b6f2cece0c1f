"""Sketches for the probability Jaccard similarity of weighted sets, and its exact value.

Each element of a set starts a Poisson process whose rate is the element's weight. Every arrival
goes to a random register, and a register keeps the element that arrived first. Two sets agree in
a register with a probability that is their probability Jaccard similarity; for sets without
weights that is the ordinary Jaccard similarity. An element's process ends as soon as it is later
than all registers of its set, so large sets need little more than one arrival per element.
"""

from __future__ import annotations

import numpy as np

from crashcube.llm.text import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted(owner: np.ndarray, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, element) with how often each occurs, as (owner, element, weight)."""
    order = np.lexsort((elements, owner))
    owner, elements = owner[order], elements[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (elements[1:] != elements[:-1])
    first = np.flatnonzero(new)
    return owner[first], elements[first], np.diff(np.append(first, len(owner))).astype(np.float64)


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, sets: int, registers: int) -> np.ndarray:
    """The element in each register of each set, as a (sets, registers) array; sets without elements hold 0."""
    first = np.full(sets * registers, np.inf)
    kept = np.zeros(sets * registers, np.uint64)
    state, time = mix(elements + _STEP), np.zeros(len(owner))
    while len(owner):
        state = mix(state + _STEP)
        time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) / 2.0**53) / weights
        slot = owner * registers + (mix(state ^ _STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        kept[slot[won]] = elements[won]
        latest = first.reshape(sets, registers).max(axis=1)
        on = time < latest[owner]
        owner, elements, weights, state, time = owner[on], elements[on], weights[on], state[on], time[on]
    return kept.reshape(sets, registers)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two sets given as (sorted elements, weights).

    The sum over common elements i of 1 / sum over all j of max(a_j / a_i, b_j / b_i). The maximum is
    a_j / a_i for those j whose a_j / b_j is at least a_i / b_i, so sorting by that ratio and running
    sums give every inner sum at once.
    """
    (left, x), (right, y) = a, b
    common, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    x_common, y_common = x[i], y[j]
    order = np.argsort(x_common / y_common, kind="stable")
    x_common, y_common = x_common[order], y_common[order]
    below = np.cumsum(y_common) - y_common + (y.sum() - y_common.sum())  # of smaller ratio: all that only b holds
    above = x.sum() - (np.cumsum(x_common) - x_common)
    return float(np.sum(1.0 / (above / x_common + below / y_common)))

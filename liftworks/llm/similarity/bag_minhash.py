"""BagMinHash (Ertl 2018): signatures whose slot collision rate is the weighted Jaccard similarity.

Weights are discretised into unit levels. Each (element, level) pair has a unit-rate Poisson process
whose points are assigned to random slots. A bag includes the levels up to its weight for that
element, and each signature slot holds the earliest arrival time from those levels. Two bags collide
on a slot if and only if that point came from a level they share.

The processes are hierarchical, so cost is logarithmic in the weight: levels 1, 2, 3-4, 5-8, ...
each form one process with the combined rate, and random bits route each of its points down a binary
tree to a single level. Points are sampled only up to a time horizon by which every slot is filled,
so most elements of a long text need a single draw.
"""

import numpy as np

from liftworks.llm.common import arrays
from liftworks.llm.common.arrays import GOLDEN_GAMMA, mix64
from liftworks.llm.similarity.bags import Bags

# Independent salts: one seeds each process, the other derives each point's level and slot.
_BLOCK_SALT = np.uint64(0xD1B54A32D192ED03)
_PLACE_SALT = np.uint64(0x8CB92BA72F3D8DD7)

# Processes expected to need more points than this sample them in batches of this size.
_DRAW_BATCH_SIZE = 16


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Return each bag's earliest arrival time per slot, or infinity for an empty bag."""
    signatures = np.full((len(bags.sizes), n_slots), np.inf)
    n_blocks = np.frexp(bags.weights - 1)[1] + 1
    bag, weight, element = (
        np.repeat(values, n_blocks)
        for values in (
            arrays.offsets_to_row_indices(bags.offsets),
            bags.weights,
            bags.elements,
        )
    )
    block = arrays.concat_ranges(0, n_blocks)
    levels_below = (1 << block) >> 1
    processes = {
        "bag": bag,
        "state": mix64(element + block.astype(np.uint64) * _BLOCK_SALT),
        "rate": np.maximum(levels_below, 1),
        "levels_seen": weight - levels_below,
    }

    horizons = n_slots * (np.log(n_slots) + 2) / np.maximum(bags.sizes, 1)
    while len(processes["bag"]):
        needs_batching = (
            horizons[processes["bag"]] * processes["rate"] > _DRAW_BATCH_SIZE
        )
        for mask, batch_size in (
            (~needs_batching, 1),
            (needs_batching, _DRAW_BATCH_SIZE),
        ):
            _simulate_poisson_processes(
                signatures, horizons, batch_size, **_filter_processes(processes, mask)
            )
        horizons *= 2
        processes = _filter_processes(
            processes, np.isinf(signatures).any(axis=1)[processes["bag"]]
        )
    return signatures


def _filter_processes(
    processes: dict[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in processes.items()}


def _simulate_poisson_processes(
    signatures: np.ndarray,
    horizons: np.ndarray,
    batch_size: int,
    bag: np.ndarray,
    state: np.ndarray,
    rate: np.ndarray,
    levels_seen: np.ndarray,
) -> None:
    """Simulate each process from time 0 to its bag's horizon, updating ``signatures`` in place."""
    n_slots = signatures.shape[1]
    increments = np.arange(1, batch_size + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
    elapsed = np.zeros(len(bag))
    while len(bag):
        draws = mix64(state + increments)
        times = -np.log(((draws >> 12) + 0.5) * 2.0**-52) / rate
        for row in times:
            row += elapsed
            elapsed = row
        within_horizon = np.flatnonzero(times < horizons[bag])
        process_indices = within_horizon % len(bag)
        point_hashes = mix64(draws.ravel()[within_horizon] ^ _PLACE_SALT)
        is_in_bag = (
            point_hashes.view(np.int64) & (rate[process_indices] - 1)
            < levels_seen[process_indices]
        )
        flat_indices = bag[process_indices] * n_slots + (
            (point_hashes >> 32) * n_slots >> 32
        ).view(np.int64)
        np.minimum.at(
            signatures.ravel(),
            flat_indices[is_in_bag],
            times.ravel()[within_horizon[is_in_bag]],
        )

        active = np.flatnonzero(elapsed < horizons[bag])
        bag = bag[active]
        state = state[active] + increments[-1]
        elapsed = elapsed[active]
        rate = rate[active]
        levels_seen = levels_seen[active]

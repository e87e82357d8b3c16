"""A minimal perfect hash function that maps n distinct 64-bit fingerprints to slots 0 to n - 1.

Uses hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009). Fingerprints are bucketed
into small groups, and each group stores one *pilot*: the first seed that hashes all of its members
to free slots. A singleton group stores an unused slot directly, encoded as a negative pilot. This
takes two bytes per key, and a lookup reads one pilot.
"""

import numpy as np

from hourlake.llm.tasks import splitmix64

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_GROUP = 2


def pilot_count(num_keys: int) -> int:
    return num_keys // _KEYS_PER_GROUP + 1


def compute_groups(fingerprints: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each fingerprint's group (its pilot index) in a hash over ``num_keys`` keys."""
    return (fingerprints % np.uint64(pilot_count(num_keys))).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot given its pilot. Unknown keys collide with existing ones."""
    hashed_slots = splitmix64(
        fingerprints ^ splitmix64(pilots.astype(np.uint64))
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find each group's pilot, largest groups first, vectorized across groups of equal size."""
    num_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < num_keys:
        raise ValueError("a perfect hash needs distinct keys")
    groups = compute_groups(fingerprints, num_keys)
    sizes = np.bincount(groups, minlength=pilot_count(num_keys))
    sorted_by_group = fingerprints[np.argsort(groups)]
    group_offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            members = sorted_by_group[group_offsets[pending, None] + np.arange(size)]
            slots = compute_slots(members, pilots[pending, None], num_keys)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            is_placed = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            occupied[slots[is_placed]] = True
            pending = pending[~is_placed]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots

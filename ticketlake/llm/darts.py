"""DartMinHash (Christiani, 2020): MinHash signatures for a batch of weighted sets.

Each element seeds pseudorandom points ("darts") in its own weight-rank plane, independently of the
set. A dart hits a set if it lies below the set's weight for that element. Each dart hashes to one
signature coordinate, which stores the minimum rank of its hits. The probability that two sets
agree in a coordinate equals their weighted Jaccard similarity.
"""

import numpy as np

from ticketlake.llm.arrays import GOLDEN_RATIO_64, expand_runs, mix64


def compute_signatures(
    set_id: np.ndarray, element: np.ndarray, weight: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one row of ``num_hashes`` ranks per set. Set ids must start at 0 and have no gaps.

    The cost per set scales with the sum of its element count and ``num_hashes * log(num_hashes)``,
    not their product. Weights must be positive, and the cost is lowest if they are not far below 1.
    """
    # An element's regions cover the weight ranges 0 to 1, 1 to 3, 3 to 7 and so on.
    entry, level = expand_runs(np.ceil(np.log2(weight + 1)).astype(np.int64))
    width = (1 << level).astype(np.float64)
    seed = mix64(element[entry] + level.view(np.uint64) * GOLDEN_RATIO_64)
    regions = (set_id[entry], seed, width, (weight[entry] + 1) / width - 1)

    # This limit fills every coordinate for most sets; the rest are retried with a higher limit.
    rank_limit = num_hashes * (np.log(num_hashes) + 2) / np.bincount(set_id, weight)
    min_ranks = np.full((len(rank_limit), num_hashes), np.inf)
    while regions[0].size:
        _throw_darts(min_ranks, rank_limit, *regions)
        incomplete = np.flatnonzero(np.isinf(min_ranks).any(axis=1)[regions[0]])
        regions, rank_limit = [
            column[incomplete] for column in regions
        ], 1.5 * rank_limit
    return min_ranks


def _throw_darts(
    min_ranks: np.ndarray,
    rank_limit: np.ndarray,
    set_id: np.ndarray,
    seed: np.ndarray,
    width: np.ndarray,
    coverage: np.ndarray,
) -> None:
    """Generate each region's darts in rank order, up to the limit, updating ``min_ranks`` in place.

    The density is one dart per unit area. Each dart's hash supplies 32 bits for the gap from the
    previous dart, 16 for its signature coordinate and 16 for its relative position across the
    region. The dart is a hit if that position is below the fraction ``coverage``.
    """
    num_hashes = min_ranks.shape[1]
    area_limit = rank_limit[set_id] * width
    active = np.arange(len(seed))
    area = np.zeros(len(seed))
    num_generated = 0
    while active.size:
        dart_ids = np.arange(
            num_generated, num_generated + max(1, num_generated // 3), dtype=np.uint64
        )
        darts = mix64(seed[active] + (dart_ids * GOLDEN_RATIO_64)[:, None])
        areas = area - np.cumsum(
            np.log(((darts >> 32).view(np.int64) + 0.5) / 2**32), axis=0
        )
        within_limit = areas < area_limit[active]

        candidates = np.flatnonzero(within_limit)
        region = active[candidates % len(active)]
        dart = darts.ravel()[candidates].view(np.int64)
        is_hit = (dart & 0xFFFF) < coverage[region] * 0x10000
        coordinate = (dart >> 16 & 0xFFFF) * num_hashes >> 16
        ranks = np.where(is_hit, areas.ravel()[candidates] / width[region], np.inf)
        np.minimum.at(
            min_ranks.ravel(), set_id[region] * num_hashes + coordinate, ranks
        )

        remaining = np.flatnonzero(within_limit[-1])
        active = active[remaining]
        area = areas[-1][remaining]
        num_generated = num_generated + len(dart_ids)

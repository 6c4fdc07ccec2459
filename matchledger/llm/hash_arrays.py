"""Weight lookup tables stored as one sorted hash array per shard, using about six bytes per key.

Keys are identified by a 32-bit hash within their shard. Shard size stays constant as a table grows,
so at 200,000 keys per shard, about one lookup in 20,000 collides and returns another key's weights.
"""

from collections.abc import Mapping

import numpy as np

from matchledger.llm import arrays
from matchledger.llm.parcels import hash_to_shard

SCHEMA = (
    "hashes binary, codes binary, weights binary, width bigint, n bigint, shard bigint"
)


def compute_addresses(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each key's shard ID (high 32 bits) and hash (low 32 bits) into a 64-bit address."""
    hashes = arrays.mix64(keys)
    return hash_to_shard(hashes, num_shards).astype(np.uint64) << 32 | hashes.astype(
        np.uint32
    )


def store(addresses: np.ndarray, weights: np.ndarray) -> dict:
    """Serialize one shard as sorted hashes with dictionary-encoded rows of ``weights``."""
    hashes = addresses.astype("<u4")
    weights = weights.astype("<f4")
    hash_order = np.argsort(hashes, kind="stable")
    weight_order = np.lexsort(weights.T)
    is_new = arrays.is_run_start(*weights[weight_order].T)
    codes = np.empty(len(hashes), np.min_scalar_type(is_new.sum()))
    codes[weight_order] = np.cumsum(is_new) - 1
    return {
        "hashes": hashes[hash_order].tobytes(),
        "codes": codes[hash_order].tobytes(),
        "weights": weights[weight_order[is_new]].tobytes(),
        "width": weights.shape[1],
    }


def look_up(
    shards: Mapping[int, dict], addresses: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of addresses found in ``shards`` and their weights padded to ``width``."""
    order = np.argsort(addresses)
    shard_ids = addresses[order] >> 32
    hashes = addresses[order].astype(np.uint32)
    is_found = np.zeros(len(order), bool)
    weights = np.zeros((len(order), width), np.float32)
    for start, length in zip(*arrays.find_runs(shard_ids)):
        if shard := shards.get(int(shard_ids[start])):
            shard_hashes = np.frombuffer(shard["hashes"], "<u4")
            matched, positions = arrays.find_sorted(
                shard_hashes, hashes[start : start + length]
            )
            codebook = np.frombuffer(shard["weights"], "<f4").reshape(
                -1, shard["width"]
            )
            codes = np.frombuffer(shard["codes"], np.min_scalar_type(len(codebook)))
            is_found[start + matched] = True
            weights[start + matched, : shard["width"]] = codebook[codes[positions]]
    return order[is_found], weights[is_found]

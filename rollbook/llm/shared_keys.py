"""Find hash keys that occur in more than one text.

Each text has tens or hundreds of keys, and nearly all keys are unique to one text. Keys are therefore packed into
binary values for the shuffle, and only the shared ones are expanded into Spark rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.ragged import Ragged, duplicate_run_mask, mix64, run_starts
from rollbook.llm.tokens import rebatch_by_bytes, to_binary, to_utf8_bytes

KeyExtractor = Callable[[pa.Array], Ragged]

# Target number of keys a task holds in memory, on both the map and reduce sides of the shuffle.
KEYS_IN_MEMORY = 1_000_000

_SHARED_FLAG = np.uint64(1)


def clear_flag_bit(keys: np.ndarray) -> np.ndarray:
    """Clear the lowest bit of each key, which is reserved for a flag."""
    return keys & ~_SHARED_FLAG


def find_shared_keys(
    texts: DataFrame, keys_of: KeyExtractor, expected_keys: int
) -> DataFrame:
    """Return a (``key``, ``id``) row for every occurrence of a key that appears in more than one text.

    ``texts`` needs a unique ``id`` and a ``text``. ``keys_of`` must return each text's distinct, even, well-mixed keys.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, math.ceil(expected_keys / KEYS_IN_MEMORY))
    packed = texts.select("id", "text").mapInArrow(
        partial(_pack_batches, keys_of, num_partitions),
        "part long, keys binary, ids binary",
    )
    return packed.groupBy("part").applyInArrow(_filter_shared_keys, "key long, id long")


def _pack_batches(
    keys_of: KeyExtractor, parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, ids, num_buffered = [], [], 0
    for batch in rebatch_by_bytes(batches):
        batch_keys = keys_of(batch["text"])
        keys.append(batch_keys.values)
        ids.append(np.repeat(batch["id"].to_numpy(), batch_keys.lengths))
        num_buffered += len(batch_keys.values)
        if num_buffered >= KEYS_IN_MEMORY:
            yield _pack_keys_by_partition(
                np.concatenate(keys), np.concatenate(ids), parts
            )
            keys, ids, num_buffered = [], [], 0
    if num_buffered:
        yield _pack_keys_by_partition(np.concatenate(keys), np.concatenate(ids), parts)


def _pack_keys_by_partition(
    keys: np.ndarray, ids: np.ndarray, parts: int
) -> pa.RecordBatch:
    """Pack keys by target partition, delta-encoding the ids so that they compress well.

    A key duplicated in this batch is already known to be shared, so it is flagged. Only one occurrence goes to the key's
    own partition and the rest are salted by id. This avoids skew even if a key occurs in a third of all texts.
    """
    is_first, is_duplicate = _flag_first_and_duplicates(keys)
    partition_ids = (
        mix64(np.where(is_first, keys, keys + ids.view(np.uint64))) % np.uint64(parts)
    ).astype(np.min_scalar_type(parts))
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    ids = ids[order]
    starts = np.flatnonzero(run_starts(partition_ids))
    id_deltas = np.diff(ids, prepend=0)
    id_deltas[starts] = ids[starts]
    offsets = np.append(starts, len(ids))
    flagged_keys = (keys | is_duplicate.astype(np.uint64))[order]
    columns = [
        partition_ids[starts].astype(np.int64),
        to_binary(Ragged(flagged_keys, offsets)),
        to_binary(Ragged(id_deltas, offsets)),
    ]
    return pa.record_batch(columns, ["part", "keys", "ids"])


def _flag_first_and_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the first occurrence of each key and for all occurrences of duplicated keys."""
    order = np.argsort(keys)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_run_mask(run_starts(keys[order]))]] = True
    is_first = ~is_duplicate
    is_first[
        np.flatnonzero(is_duplicate)[
            np.unique(keys[is_duplicate], return_index=True)[1]
        ]
    ] = True
    return is_first, is_duplicate


def _filter_shared_keys(parcels: pa.Table) -> pa.Table:
    flagged_keys = to_utf8_bytes(parcels["keys"].combine_chunks()).values.view(
        np.uint64
    )
    ids = np.concatenate(
        [
            np.frombuffer(id_deltas, np.int64).cumsum()
            for id_deltas in parcels["ids"].to_pylist()
        ]
    )
    keys = clear_flag_bit(flagged_keys)
    is_shared = (flagged_keys != keys) | _flag_first_and_duplicates(keys)[1]
    return pa.table({"key": keys[is_shared].view(np.int64), "id": ids[is_shared]})

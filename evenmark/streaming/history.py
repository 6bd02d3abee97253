"""Look up earlier entries for the keys in a micro-batch without scanning the full history."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from evenmark.operators.skew import get_max_group_rows
from evenmark.sources.stored import StoredTable
from evenmark.workspace import release_tables, reopen_in_session, tabled

# Maximum number of entries kept in the state store per key and per shard, respectively.
HELD_ENTRIES = 20_000
SHELF_ENTRIES = 500_000

# Each state access costs milliseconds regardless of size, so keys are hashed into shards that share one state.
SHARDS_PER_BUCKET = 32

# Entries pass through pandas as small serialized Arrow batches, which preserves large IDs, nulls and microseconds.
_PACKED_ROWS = 128

# Number of input batches that a task sorts by shard at a time.
_SORTED_BATCHES = 32


class KeyHistory:
    """Keeps each key's entries, compressed, in Spark's state store. A batch loads only the shards of its own keys.

    All entries are also written to ``table``. Hot keys that exceed the per-key limit, and all keys of a shard that
    has overflowed, are read from that table in parallel instead. The shard count scales with the table's bucket count.
    """

    def __init__(self, table: StoredTable, key: Sequence[str]):
        self.table, self.key = table, key

    def follow(self, entries: DataFrame) -> DataFrame:
        """Build the stateful stream whose micro-batches are passed to :meth:`recalled`."""
        max_per_key = min(HELD_ENTRIES, get_max_group_rows(entries.sparkSession))
        # Hash collisions are harmless: colliding keys are returned together, each with its full history.
        keyed_df = entries.select(
            F.xxhash64(*self.key).alias("key"), F.struct("*").alias("entry")
        )
        return _with_key_history(
            keyed_df,
            SHARDS_PER_BUCKET * self.table.bucket_count,
            max_per_key,
            SHELF_ENTRIES,
        )

    @contextmanager
    def recalled(self, batch: DataFrame, number: int) -> Iterator[DataFrame]:
        """Store a micro-batch and yield the full history of its keys. The result may contain duplicates."""
        materialized = tabled(batch)
        # Stateful streams disable AQE, so in the stream's session every task would write a file to every bucket.
        df = reopen_in_session(materialized, self.table.spark)
        self.table.add(number, df.where("arrived").select("entry.*"))
        entries, overflow = (
            df.where(F.col("held") == in_state).select("entry.*")
            for in_state in (True, False)
        )
        if not overflow.isEmpty():
            entries = entries.unionByName(
                self.table.read(touching=overflow.select(*self.key))
            )
        yield entries
        release_tables(materialized)


def _with_key_history(
    keyed_df: DataFrame, num_shards: int, max_per_key: int, max_per_shard: int
) -> DataFrame:
    """Emit each new ``entry`` (``arrived``), plus the earlier ones for its ``key`` if still in state (``held``)."""
    schema = to_arrow_schema(keyed_df.schema)

    def deserialize(blobs: Iterable[bytes]) -> pa.Table:
        return pa.Table.from_batches(
            (pa.ipc.read_record_batch(pa.py_buffer(blob), schema) for blob in blobs),
            schema,
        )

    def serialize(
        rows: pa.Table, is_new: bool, in_state: bool
    ) -> Iterator[pd.DataFrame]:
        if len(rows):
            blobs = [
                batch.serialize().to_pybytes()
                for batch in rows.to_batches(_PACKED_ROWS)
            ]
            yield pd.DataFrame({"entries": blobs, "arrived": is_new, "held": in_state})

    def compress(rows: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, schema, options=options) as writer:
            writer.write_table(rows)
        return sink.getvalue().to_pybytes()

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(filter(len, batches), _SORTED_BATCHES):
            (rows,) = (
                pa.Table.from_batches(batch_group)
                .cast(schema)
                .combine_chunks()
                .to_batches()
            )
            shards = rows["key"].to_numpy() % num_shards
            order = np.argsort(shards, kind="stable")
            rows, shards = rows.take(order), shards[order]
            starts = np.flatnonzero(
                (np.arange(len(shards)) - np.searchsorted(shards, shards))
                % _PACKED_ROWS
                == 0
            )
            blobs = [
                rows[start:end].serialize().to_pybytes()
                for start, end in pairwise([*starts, len(rows)])
            ]
            yield pa.record_batch(
                {"shelf": shards[starts], "entries": pa.array(blobs, pa.binary())}
            )

    def update_shard_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        in_state, hot_keys, compressed = state.getOption or (
            True,
            [],
            compress(deserialize([])),
        )
        shard = pa.ipc.open_stream(
            compressed, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()
        num_old = len(shard)
        for chunk in chunks:
            shard = pa.concat_tables(
                [shard, deserialize(chunk["entries"])]
            ).combine_chunks()
            keys, counts = np.unique(shard["key"].to_numpy(), return_counts=True)
            hot_keys = sorted({*hot_keys, *keys[counts > max_per_key].tolist()})
            keep_mask = ~np.isin(shard["key"].to_numpy(), hot_keys)
            if not (
                in_state := in_state
                and int(keep_mask.sum()) + len(hot_keys) <= max_per_shard
            ):
                keep_mask, hot_keys = np.zeros_like(keep_mask), []
            if not keep_mask.all():
                yield from serialize(
                    shard[num_old:].filter(~keep_mask[num_old:]),
                    is_new=True,
                    in_state=False,
                )
                shard = shard.filter(keep_mask)
                num_old = int(keep_mask[:num_old].sum())
        state.update((in_state, hot_keys, compress(shard)))
        keys = shard["key"].to_numpy()
        yield from serialize(
            shard[:num_old].filter(np.isin(keys[:num_old], keys[num_old:])),
            is_new=False,
            in_state=True,
        )
        yield from serialize(shard[num_old:], is_new=True, in_state=True)

    def explode_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blobs in pa.table(batch).to_batches(_PACKED_ROWS):
                entries = deserialize(blobs["entries"].to_pylist())["entry"]
                indices = np.repeat(
                    np.arange(len(blobs)), [len(chunk) for chunk in entries.chunks]
                )
                yield blobs.select(["arrived", "held"]).take(indices).add_column(
                    0, "entry", entries.combine_chunks()
                )

    history_df = (
        keyed_df.mapInArrow(split_by_shard, "shelf long, entries binary")
        .groupBy("shelf")
        .applyInPandasWithState(
            update_shard_state,
            "entries binary, arrived boolean, held boolean",
            "held boolean, crowded_keys array<long>, entries binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    output_schema = (
        StructType([keyed_df.schema["entry"]])
        .add("arrived", "boolean")
        .add("held", "boolean")
    )
    return history_df.mapInArrow(explode_entries, output_schema)

"""Build small raw tables for tests: rows are written as Parquet with the
tables' fixed schemas into a folder laid out like the real ones."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from eventide.sources.tables import SCHEMAS

_ARROW = {"LongType()": pa.int64(), "IntegerType()": pa.int32(), "StringType()": pa.string(),
          "DoubleType()": pa.float64(), "TimestampType()": pa.timestamp("us", tz="UTC")}


def write_tables(base: str, tables: dict[str, list[tuple]]) -> str:
    os.makedirs(base, exist_ok=True)
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        arrow_schema = pa.schema([(f.name, _ARROW[repr(f.dataType)]) for f in schema.fields])
        cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        table = pa.table({f.name: pa.array(list(c), type=arrow_schema.field(f.name).type)
                          for f, c in zip(schema.fields, cols)}, schema=arrow_schema)
        pq.write_table(table, os.path.join(base, f"{name}.parquet"))
    return base


def split_table(src_dir: str, name: str, dest: str, parts: int, seed: int = 7) -> str:
    """Copy one table as ``parts`` files (rows shuffled) into ``dest/<name>.parquet/``."""
    import numpy as np

    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = np.random.default_rng(seed).permutation(t.num_rows)
    t = t.take(pa.array(order))
    out = os.path.join(dest, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = max(1, -(-t.num_rows // parts))
    for i in range(parts):
        chunk = t.slice(i * step, step)
        pq.write_table(chunk, os.path.join(out, f"part-{i:05d}.parquet"))
        os.utime(os.path.join(out, f"part-{i:05d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return dest

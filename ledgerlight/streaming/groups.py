"""State of many customers in one entry of the state store.

A stateful processor reaches the store over a socket, and one call takes longer than
applying a record. Customers are therefore dealt out to a fixed number of groups. The
state of a group is one JSON list with an object for each customer, which is read
and written once in each micro-batch that has records of the group.

Python receives and returns rows one value at a time, which also takes longer than
applying a record. Records therefore go to a processor, and come back, as JSON text,
and the records that a task reads for the same group go together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Fixed when a job first starts. More groups make a batch with few records cheaper,
# fewer groups one with many.
GROUPS = 16_384

STATE = "customers"

# Rows that a processor returns in one text, at most.
TEXT_ROWS = 1000

# Records that a task holds to put those of a group together, at most.
HELD_RECORDS = 250_000


def state_group(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(GROUPS))


def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the texts in ``record`` of each ``state_group``, with commas between."""

    def joined(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches(held).group_by("state_group", use_threads=False).aggregate([("record", "list")])
        texts = pc.binary_join(found["record_list"], ",")
        yield from pa.table({"state_group": found["state_group"], "record": texts}).to_batches()

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= HELD_RECORDS:
            yield from joined(held)
            held, size = [], 0
    if size:
        yield from joined(held)


def apply_by_group(
    records: DataFrame, processor: CustomerGroupProcessor, schema: T.StructType, so_far: DataFrame | None = None
) -> DataFrame:
    """The rows of ``schema`` that ``processor`` emits for a stream of records.

    Records are dealt out by the group of their customer, those without a key over all
    groups. ``so_far`` (``group_states``) is the state to start from. The processor sees
    and emits timestamps as microseconds, and emits lists as their JSON text.
    """
    key = F.coalesce("rec_key", F.col("seq").cast("string"))
    values = [F.unix_micros(f.name).alias(f.name) if f.dataType == T.TimestampType() else f.name for f in records.schema]
    texts = records.select(
        state_group(key).alias("state_group"), F.to_json(F.struct(*values)).alias("record")
    ).mapInArrow(together, "state_group long, record string")
    times = [f.name for f in schema if f.dataType == T.TimestampType()]
    lists = [f.name for f in schema if isinstance(f.dataType, T.ArrayType)]
    row = T.StructType([T.StructField(f.name, T.LongType()) if f.name in times else f for f in schema])
    emitted = texts.groupBy("state_group").transformWithState(
        TextProcessor(processor, lists), "found string", "Append", "None", initialState=so_far and so_far.groupBy("state_group")
    )
    return emitted.select(F.inline(F.from_json("found", T.ArrayType(row)))).select(
        *[F.timestamp_micros(name).alias(name) if name in times else name for name in schema.fieldNames()]
    )


def group_states(customers: DataFrame) -> DataFrame:
    """The initial state of all groups, from one row for each customer with ``rec_key`` and the state's fields."""
    return customers.groupBy(state_group(F.col("rec_key")).alias("state_group")).agg(
        F.to_json(F.collect_list(F.struct(*customers.columns))).alias(STATE)
    )


class CustomerGroupProcessor(StatefulProcessor):
    """Applies each customer's new records in ``seq`` order to the customer's state.

    No later batch holds a new record at or below the last ``seq`` applied, so such
    a record is a copy, and one number for each customer stands for all records seen.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.saved = handle.getValueState(STATE, f"{STATE} string")

    def apply(self, key: str | None, state: dict, records: list) -> Iterator[Record]:
        """Change ``state``, which is empty for a new customer, and give the rows to emit."""
        raise NotImplementedError

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.saved.update((initialState[STATE],))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Record]:
        found = self.saved.get()
        customers = {c.get("rec_key"): c for c in json.loads(found[0])} if found else {}
        records = {}
        for r in rows:
            records.setdefault(r.rec_key, []).append(r)
        for customer, of_customer in records.items():
            state = customers.setdefault(customer, {"rec_key": customer})
            last, fresh = state.get("last_seq"), []
            for r in sorted(of_customer, key=lambda r: r.seq):
                if last is None or r.seq > last:
                    fresh.append(r)
                    last = r.seq
            if fresh:
                state["last_seq"] = last
                yield from self.apply(customer, state, fresh)
        self.saved.update((json.dumps(list(customers.values())),))

    def close(self) -> None:
        pass


class Record(dict):
    """A record whose values are also attributes, as in a Spark row; those left out are null."""

    __getattr__ = dict.get


class TextProcessor(StatefulProcessor):
    """Runs a group processor on records in JSON text; emits JSON lists of its rows."""

    def __init__(self, processor: CustomerGroupProcessor, lists: list[str]) -> None:
        self.processor, self.lists = processor, lists

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.processor.init(handle)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.processor.handleInitialState(key, initialState, timerValues)

    def _text(self, rows: list[Record]) -> str:
        if not self.lists:
            return json.dumps(rows)
        texts = []
        for row in rows:
            values = {name: value for name, value in row.items() if value is not None}
            lists = [f'"{name}":{values.pop(name)}' for name in self.lists if name in values]
            texts.append(",".join([json.dumps(values)[:-1], *lists]) + "}")
        return f"[{','.join(texts)}]"

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        records = (Record(record) for r in rows for record in json.loads(f"[{r.record}]"))
        emitted = self.processor.handleInputRows(key, records, timerValues)
        while found := list(islice(emitted, TEXT_ROWS)):
            yield Row(found=self._text(found))

    def close(self) -> None:
        self.processor.close()

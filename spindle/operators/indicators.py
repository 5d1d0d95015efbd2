"""Matching events against a table of indicator rules.

A rule names an event type, one event field and a LIKE pattern (``%`` any run,
``_`` one character, every other character literal, backslash included).

The events are read once. Wildcard rules are looked up in an index of their fixed parts, which each
task builds for itself. Exact rules can be far more, so they are joined by value; an event takes part in the join only with
fields whose values some rule can name, so nearly all events are gone before any shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..schemas import EVENT_FIELDS
from . import bits
from .events import has_wildcard
from .patterns import PatternIndex

for _module in (sys.modules[__name__], bits):
    cloudpickle.register_pickle_by_value(_module)

RULE_COLUMNS = ["indicator_id", "event_type", "field", "pattern"]
#: Wildcard rules are held by every task; a table with more of them is refused.
MOST_WILDCARD_RULES = 1_000_000
FILTER_BITS = 26  # binary logarithm of the bits that tell which values exact rules can name: 8 MB


def _rule_hash(event_type, field, value):
    return F.xxhash64(event_type, field, value)


def match_rule_table(events: DataFrame, rules: DataFrame, ident: list[str] | None = None) -> DataFrame:
    """``ident..., indicator_id`` for every event and rule that match.

    ``events`` holds the decoded event fields plus the ``ident`` columns (by
    default ``partition, offset``); ``rules`` holds ``indicator_id, event_type,
    field, pattern``. A rule repeated under two ids yields two rows; a rule
    naming an unknown field, or with a null, matches nothing. More than
    ``MOST_WILDCARD_RULES`` wildcard rules raise an error; exact rules have no limit.
    """
    ident = list(ident or ["partition", "offset"])
    rules = rules.select(*RULE_COLUMNS).where(F.col("field").isin(list(EVENT_FIELDS)))
    exact = rules.where(~has_wildcard(F.col("pattern"))).select(
        "indicator_id", F.col("event_type").alias("_type"), F.col("field").alias("_field"), F.col("pattern").alias("_value"))
    wild = rules.where(has_wildcard(F.col("pattern")) & F.col("event_type").isNotNull()).limit(MOST_WILDCARD_RULES + 1).toArrow()
    if wild.num_rows > MOST_WILDCARD_RULES:
        raise ValueError(f"more than {MOST_WILDCARD_RULES} wildcard rules")
    context = events.sparkSession.sparkContext
    patterns = context.broadcast((wild["indicator_id"].to_pylist(), list(zip(*[wild[c].to_pylist() for c in RULE_COLUMNS[1:]]))))
    named = context.broadcast(bits.hash_bits(
        exact.select(_rule_hash("_type", "_field", "_value").alias("h")), "h", FILTER_BITS))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each wildcard hit, with its rule, and for each value that an exact rule can name."""
        ids, index = patterns.value[0], PatternIndex(patterns.value[1])
        for batch in batches:
            types = batch.column(len(ident)).to_pylist()
            for k, field in enumerate(EVENT_FIELDS):
                values = batch.column(len(ident) + 1 + k)
                rows = np.flatnonzero(bits.may_hold(named.value, batch.column(len(ident) + 1 + len(EVENT_FIELDS) + k).to_numpy()))
                found_rows, found_ids = [], []
                if ids:
                    coded = values.dictionary_encode()
                    hits = [index.matches(field, v) if v is not None else {} for v in coded.dictionary.to_pylist()]
                    codes = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)
                    for row in np.flatnonzero(np.array([*map(bool, hits), False])[codes]).tolist():
                        for number in hits[codes[row]].get(types[row], ()):
                            found_rows.append(row)
                            found_ids.append(ids[number])
                for at, rule in ((rows, None), (found_rows, found_ids)):
                    if len(at):
                        part = batch.take(pa.array(at, pa.int64()))
                        # A hit has nothing to be joined with; its own number keeps hits from meeting in one task.
                        keys = [part.column(len(ident)), pa.array([field] * len(at)), part.column(len(ident) + 1 + k)] \
                            if rule is None else [pa.array([""] * len(at))] * 2 + [pa.array(map(str, at))]
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns[: len(ident)], *keys, pa.array(rule or [None] * len(at), pa.int64())], names=schema.names)

    columns = [F.col(c).alias(f"_ident{k}") for k, c in enumerate(ident)]
    hashes = [_rule_hash("event_type", F.lit(f), f).alias(f"_hash_{f}") for f in EVENT_FIELDS]
    read = events.select(*columns, F.col("event_type"), *[F.col(f).alias(f"_{f}") for f in EVENT_FIELDS], *hashes)
    schema = StructType([*read.schema.fields[: len(ident)], *[StructField(c, StringType()) for c in ("_type", "_field", "_value")],
                         StructField("_hit", LongType())])
    joined = read.mapInArrow(find, schema).join(exact, ["_type", "_field", "_value"], "left")
    matched = F.coalesce("_hit", "indicator_id")
    return joined.where(matched.isNotNull()).select(
        *[F.col(f"_ident{k}").alias(c) for k, c in enumerate(ident)], matched.alias("indicator_id"))

"""Command-line entry for the jobs, for ``spark-submit spindle/cli.py <job> ...``.

    enrich         scan lines + inventory -> enrichment rows (Parquet or text)
    filter-batch   topic table -> indicator matches keyed by message time
    filter-stream  topic stream -> indicator matches (Kafka or file-backed output)
    land           topic stream -> decoded events as Parquet folders by day
    load-topic     n copies of the template event -> topic
    report         any named job over a folder of input tables -> Parquet
"""

from __future__ import annotations

import argparse
import json
import os
import sys

if __name__ == "__main__" and not __package__:
    # Run as a script (spark-submit spindle/cli.py): make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from spindle.operators.events import DEFAULT_QUERY
from spindle.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="spindle")
    sub = p.add_subparsers(dest="job", required=True)

    e = sub.add_parser("enrich", help="batch enrichment of scan lines with the inventory")
    e.add_argument("--main", required=True, help="scan lines: text glob or line table")
    e.add_argument("--lookup", required=True, help="inventory lines: text glob or line table")
    e.add_argument("--output", required=True)
    e.add_argument("--format", default="parquet", choices=["parquet", "text"])
    e.add_argument("--input-format", default="text", choices=["text", "parquet"])
    e.add_argument("--rejects")
    e.add_argument("--mode", default="errorifexists")

    def topic_args(q, stream: bool):
        q.add_argument("--source", help="file-backed topic (Parquet file or folder)")
        q.add_argument("--servers", help="Kafka bootstrap servers; reads Kafka when given")
        q.add_argument("--topic", default="endpoint-actions")
        if stream:
            q.add_argument("--checkpoint", required=True)
            q.add_argument("--trigger", default="availableNow", help="availableNow or a processing-time interval")
            q.add_argument("--max-offsets-per-trigger", type=int, help="bound each Kafka micro-batch")

    fb = sub.add_parser("filter-batch", help="one-shot indicator filter over the topic")
    topic_args(fb, False)
    fb.add_argument("--ranges", help='JSON {"partition": [start, end], ...}; default: everything')
    target = fb.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="file-backed output topic folder")
    target.add_argument("--output-servers", help="Kafka bootstrap servers to publish to")
    fb.add_argument("--output-topic", default="endpoint-actions-matched")

    fs = sub.add_parser("filter-stream", help="streaming indicator filter")
    topic_args(fs, True)
    fs.add_argument("--output", help="file-backed output topic folder")
    fs.add_argument("--output-topic", default="endpoint-actions-matched")
    fs.add_argument("--quarantine")
    fs.add_argument("--query", default=DEFAULT_QUERY)
    fs.add_argument("--window", default="5 seconds")

    la = sub.add_parser("land", help="land decoded events as Parquet by day")
    topic_args(la, True)
    la.add_argument("--output", required=True)
    la.add_argument("--quarantine")

    rp = sub.add_parser("report", help="run a named job over a folder of input tables")
    rp.add_argument("name", choices=sorted(_reports()))
    rp.add_argument("--tables", required=True, help="folder holding main_text, lookup_text, action_topic, ...")
    rp.add_argument("--output", required=True)
    rp.add_argument("--mode", default="errorifexists")

    lt = sub.add_parser("load-topic", help="publish n copies of the template event")
    lt.add_argument("--n", type=int, required=True)
    lt.add_argument("--partitions", type=int)
    lt.add_argument("--output", help="file-backed topic folder")
    lt.add_argument("--servers")
    lt.add_argument("--topic", default="endpoint-actions")
    return p


def _reports() -> dict:
    """Named jobs that take ``(spark, tables_dir)`` and return a DataFrame."""
    from spindle.plans import assets, enrichment, hunting, inventory, streams, topic
    jobs = {}
    for module in (enrichment, topic, assets, streams, inventory, hunting):
        for name in getattr(module, "REPORTS", ()):
            jobs[name] = getattr(module, name)
    return jobs


def _trigger(text: str) -> dict:
    return {"availableNow": True} if text == "availableNow" else {"processingTime": text}


def _source(spark, a, stream: bool):
    from spindle.sources.topic import read_topic
    if a.servers:
        return read_topic(spark, fmt="kafka", servers=a.servers, topic=a.topic, stream=stream,
                          max_offsets_per_trigger=getattr(a, "max_offsets_per_trigger", None))
    return read_topic(spark, a.source, stream=stream)


def main(argv: list[str] | None = None) -> None:
    a = _parser().parse_args(argv)
    spark = build_session(app_name=f"spindle-{a.job}")
    if a.job == "enrich":
        from spindle.plans.enrichment import enrich_files
        enrich_files(spark, a.main, a.lookup, a.output, fmt=a.format, input_format=a.input_format,
                     rejects=a.rejects, mode=a.mode)
    elif a.job == "filter-batch":
        from spindle.plans.topic import filtered_messages
        from spindle.operators.events import (
            INDICATOR_EVENT_TYPE, PREDICATE_FIELDS, decode_events, leading_field_may_equal)
        from spindle.sources.topic import read_topic_ranges, write_topic
        if a.ranges:
            ranges = {int(k): tuple(v) for k, v in json.loads(a.ranges).items()}
            src = read_topic_ranges(spark, a.source, ranges, fmt="kafka" if a.servers else "parquet",
                                    servers=a.servers, topic=a.topic)
        else:
            src = _source(spark, a, False)
        src = src.where(leading_field_may_equal(INDICATOR_EVENT_TYPE))
        decoded = decode_events(src, "skip", ["partition", "offset", "timestamp", "value"], PREDICATE_FIELDS)
        kafka = {"fmt": "kafka", "servers": a.output_servers, "topic": a.output_topic} if a.output_servers else {}
        write_topic(filtered_messages(decoded, reencode=False), a.output, **kafka)
    elif a.job == "filter-stream":
        from spindle.streaming.jobs import run_to_completion, start_filter_stream
        sink = "parquet" if a.output else "kafka"
        qs = start_filter_stream(_source(spark, a, True), a.checkpoint, output=a.output, sink=sink,
                                 servers=a.servers, topic=a.output_topic, query=a.query, window=a.window,
                                 quarantine=a.quarantine, trigger=_trigger(a.trigger))
        run_to_completion(qs)
    elif a.job == "land":
        from spindle.streaming.jobs import run_to_completion, start_landing
        run_to_completion(start_landing(_source(spark, a, True), a.output, a.checkpoint, a.quarantine,
                                        _trigger(a.trigger)))
    elif a.job == "report":
        _reports()[a.name](spark, a.tables).write.mode(a.mode).parquet(a.output)
    elif a.job == "load-topic":
        from spindle.sources.generate import load_topic
        load_topic(spark, a.n, a.output, fmt="kafka" if a.servers else "parquet", servers=a.servers,
                   topic=a.topic, partitions=a.partitions)


if __name__ == "__main__":
    main()

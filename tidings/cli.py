"""Command-line entry point for the long-running ingest.

    python -m tidings.cli --kafka broker:9092 --output /lake/posts
        --checkpoint /lake/_checkpoints/posts [--clean /lake/lexicons]
        [--quarantine /lake/quarantine] [--trigger "1 minute"]

    python -m tidings.cli --files /exports/records --output ... --checkpoint ...

One query reads all subscribed topics and appends to the post table
partitioned by topic; it runs until stopped or failed and resumes from its
checkpoint when started again. With --quarantine a second query, with its
own checkpoint, keeps unreadable records in their own table; every record
still reaches the post table.
"""

from __future__ import annotations

import argparse

from tidings.operators.text import Lexicons
from tidings.plans.clean import DEFAULT_STEPS
from tidings.schema import ENVELOPE_SCHEMA, SUBSCRIBED_TOPICS
from tidings.sources.topics import kafka_topics
from tidings.streaming.jobs import start_ingest, start_quarantine


def _records(spark, args):
    if args.kafka:
        return kafka_topics(spark, args.kafka, args.topics, args.starting_offsets, args.max_offsets_per_trigger)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if args.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(args.max_files_per_trigger))
    if args.max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(args.max_bytes_per_trigger))
    return reader.parquet(args.files)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers")
    source.add_argument("--files", help="folder of Parquet topic records")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--topics", nargs="+", default=list(SUBSCRIBED_TOPICS))
    parser.add_argument("--clean", metavar="LEXICON_FOLDER", help="clean text with the default chain")
    parser.add_argument("--quarantine", metavar="FOLDER", help="also keep unreadable records here")
    parser.add_argument("--raw-payload", action="store_true", help="add raw_value for unreadable records")
    parser.add_argument("--trigger", default=None, help='"available_now" or an interval such as "1 minute"')
    parser.add_argument("--starting-offsets", default="earliest")
    parser.add_argument("--max-offsets-per-trigger", type=int)
    parser.add_argument("--max-files-per-trigger", type=int)
    parser.add_argument("--max-bytes-per-trigger", type=int, help="input bytes per micro-batch (file source)")
    parser.add_argument("--files-per-topic", type=int, help="files each micro-batch writes per topic")
    args = parser.parse_args(argv)

    spark = build_session_from_environment()
    lexicons = Lexicons.from_tables(spark, args.clean) if args.clean else None
    queries = [
        start_ingest(
            _records(spark, args), args.output, f"{args.checkpoint}/posts", args.topics,
            steps=DEFAULT_STEPS if args.clean else None, lexicons=lexicons,
            raw_payload=args.raw_payload, trigger=args.trigger,
            # Kafka offsets are delivered once per checkpoint; exports may repeat records.
            dedupe=not args.kafka,
            files_per_topic=args.files_per_topic,
        )
    ]
    if args.quarantine:
        queries.append(
            start_quarantine(_records(spark, args), args.quarantine, f"{args.checkpoint}/quarantine",
                             args.topics, trigger=args.trigger)
        )
    if args.trigger == "available_now":
        for query in queries:
            query.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


def build_session_from_environment():
    """The session spark-submit configured, with the recommended settings added
    where the submitter left them unset."""
    from pyspark.sql import SparkSession

    from tidings.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName("tidings-ingest")
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


if __name__ == "__main__":
    main()

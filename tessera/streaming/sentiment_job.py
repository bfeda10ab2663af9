"""Job: label the posts of a Kafka topic and deliver them to a search index.

    spark-submit --py-files tessera.zip tessera/streaming/sentiment_job.py \\
        --brokers broker:9092 --topic posts --lexicon /shared/valence_terms.parquet \\
        --rules /shared/topic_rules.parquet --output /shared/labelled-posts --index-url http://search:9200
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.topics import load_rules
from tessera.session import build_session
from tessera.streaming import feed, pipelines


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Label incoming posts with a sentiment and a topic hashtag.")
    parser.add_argument("--brokers", required=True, help="address of the feed, host:port[,host:port...]")
    parser.add_argument("--topic", required=True, help="topic that carries the posts")
    parser.add_argument("--lexicon", required=True, help="Parquet table of terms and their valence")
    parser.add_argument("--rules", required=True, help="Parquet table of phrases, tags and their priority")
    parser.add_argument("--output", required=True, help="shared folder for the labelled posts, bulk requests and checkpoint")
    parser.add_argument("--index", default="posts", help="name of the search index")
    parser.add_argument("--index-url", help="address of the search index; without it only the bulk request files are written")
    parser.add_argument("--trigger", default="20 seconds", help="time between batches")
    return parser.parse_args(argv)


def start_job(spark: SparkSession, args: argparse.Namespace, **kw) -> StreamingQuery:
    """Start the stream; the same output folder resumes where a stopped job left off."""
    posts = feed.kafka_feed(spark, args.brokers, args.topic)
    return pipelines.sentiment_stream(
        posts, spark.read.parquet(args.lexicon), load_rules(spark.read.parquet(args.rules)), f"{args.output}/labelled",
        f"{args.output}/bulk", f"{args.output}/_checkpoint", trigger=args.trigger, index=args.index, index_url=args.index_url, **kw)


if __name__ == "__main__":
    start_job(build_session("sentiment-stream"), arguments()).awaitTermination()

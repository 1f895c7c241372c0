"""Topic modeling of an archive's hosts, based on the anchor text of cross-host links."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.views import get_cross_host_links
from crawlgraph.functions.text import find_all
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize, materialize_with_count, partitions_for

# Stop words: navigational anchor text that does not describe the link target.
NAVIGATION_WORDS = (
    "about and back click details for here home http https link more next page previous read site source the this "
    "website www"
).split()

# Host names and URLs in anchor text carry no topic information.
_URL_PATTERN = r"(?<!\S)(?=\S*\w\.\w)\S+"
_WORD_PATTERN = r"[\p{L}\p{M}]{3,}|[\p{IsHan}\p{IsHangul}]{2}"

_TERMS_PER_TOPIC = 8
# Topic inference for one host costs about as much as shuffling this many edges.
_ROW_WEIGHT = 200


def anchor_topics(
    markers: DataFrame, topics: int = 20, buckets: int = 1 << 18, passes: int = 12
) -> DataFrame:
    """Fit an LDA topic model to inbound anchor text and return one row per host with an inbound cross-host link.

    Each row has the topic distribution ``topic_mix``, which sums to 1, the dominant ``topic`` with its
    ``weight`` and ``topic_terms``, and the host's number of distinct ``terms``. A host with no terms
    gets a uniform distribution and a null dominant topic.

    Words are weighted by the logarithm of the number of linking hosts that use them, so neither a
    site-wide footer link nor a very popular target can dominate a topic. The vocabulary is not
    truncated: words are hashed into ``buckets``, which bounds the model size.
    """
    words = find_all(
        F.regexp_replace(F.lower("extras"), _URL_PATTERN, " "), _WORD_PATTERN
    )
    word_counts = (
        get_cross_host_links(markers)
        .select("from_host", "to_host", "extras")
        .distinct()
        .select(
            "from_host",
            F.col("to_host").alias("host"),
            F.explode_outer(words).alias("word"),
        )
        .groupBy("host", "word")
        .agg(F.count_distinct("from_host").alias("users"))
    )
    word_counts = materialize(word_counts, "anchor-words")
    hashed = word_counts.where(~F.col("word").isin(NAVIGATION_WORDS)).withColumn(
        "bucket", F.pmod(F.xxhash64("word"), buckets)
    )
    bucket_labels = materialize(_label_buckets(hashed), "buckets")
    vocabulary = sorted(row.name for row in bucket_labels.collect())

    hosts = word_counts.select("host").distinct()
    uniform_mix = F.array_repeat(F.lit(1 / topics), topics)
    if vocabulary:
        host_topics, topic_terms = _fit_lda(
            lookup(hashed, bucket_labels, "bucket"), vocabulary, topics, passes
        )
        hosts = hosts.join(host_topics, "host", "left").fillna({"terms": 0})
    else:
        hosts = hosts.select(
            "host", F.lit(0).cast("long").alias("terms"), uniform_mix.alias("mix")
        )
        topic_terms = [""]

    mix = F.coalesce("mix", uniform_mix)
    topic = F.when(
        F.col("terms") > 0, F.array_position(mix, F.array_max(mix)) - 1
    ).cast("int")
    return hosts.select(
        "host",
        "terms",
        topic.alias("topic"),
        F.get(mix, topic).alias("weight"),
        F.get(F.lit(topic_terms), topic).alias("topic_terms"),
        mix.alias("topic_mix"),
    )


def _label_buckets(hashed_words: DataFrame) -> DataFrame:
    """Return a ``name`` for each non-empty ``bucket``: its word with the highest document (host) frequency."""
    doc_frequencies = hashed_words.groupBy("bucket", "word").count()
    return doc_frequencies.groupBy("bucket").agg(
        F.max_by("word", F.struct("count", "word")).alias("name")
    )


def _fit_lda(
    word_counts: DataFrame, vocabulary: list[str], topics: int, passes: int
) -> tuple[DataFrame, list[str]]:
    """Return each host's ``terms`` and ``mix``, and each topic's top terms. The bucket count bounds document size."""
    by_bucket = word_counts.groupBy("host", "name").agg(
        F.sum("users").alias("users"), F.count("*").alias("terms")
    )
    repeated_terms = F.array_repeat("name", (F.floor(F.log2("users")) + 1).cast("int"))
    documents = by_bucket.groupBy("host").agg(
        F.flatten(F.collect_list(repeated_terms)).alias("words"),
        F.sum("terms").alias("terms"),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="words", outputCol="features"
    )
    documents, num_documents = materialize_with_count(
        vectorizer.transform(documents).drop("words"), "documents"
    )
    num_partitions = partitions_for(
        word_counts.sparkSession, num_documents * _ROW_WEIGHT
    )
    documents = documents.repartition(num_partitions, "host").sortWithinPartitions(
        "host"
    )

    model = LDA(
        k=topics, maxIter=passes, subsamplingRate=1.0, learningOffset=1.0, seed=0
    ).fit(documents)
    topic_rows = sorted(model.describeTopics(_TERMS_PER_TOPIC).collect())
    topic_terms = [
        " ".join(vocabulary[index] for index in row.termIndices) for row in topic_rows
    ]
    host_topics = model.transform(documents).select(
        "host", "terms", vector_to_array("topicDistribution").alias("mix")
    )
    return host_topics, topic_terms

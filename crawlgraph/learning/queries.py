"""Query entry points that run the ML models on the tables in a data directory.

Forecasts and classifiers write their ``model`` and a JSON ``report`` of evaluation metrics to a new ``folder``,
which defaults to a scratch path in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.graph.model import build_host_link_graph
from crawlgraph.learning import changes, embeddings, link_prediction, spam, topics
from crawlgraph.runtime import materialize, new_scratch_path
from crawlgraph.sources.tables import load_markers, load_table

# Forecast models are trained on the markers before 2023-01-01T00:00:00Z.
TRAINING_CUTOFF = 1672531200


def spam_host_classifier(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score every crawled host for link spam."""
    folder = folder or new_scratch_path(spark, "spam")
    labels = load_table(spark, data_dir, "host_labels")
    scored = spam.classify_spam_hosts(
        load_markers(spark, data_dir), labels, f"{folder}/model"
    )
    _save_metrics(spark, f"{folder}/report", auc=scored.auc)
    return scored.rows


def page_change_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = TRAINING_CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Forecast which pages will have changed their links by the next fetch, to schedule recrawls."""
    folder = folder or new_scratch_path(spark, "changes")
    scored = changes.forecast_changes(
        load_markers(spark, data_dir), cutoff, f"{folder}/model"
    )
    _save_metrics(spark, f"{folder}/report", auc=scored.auc)
    return scored.rows


def host_link_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = TRAINING_CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict the ten sites that each host is most likely to link to next, to guide a focused crawl."""
    folder = folder or new_scratch_path(spark, "links")
    predictions = link_prediction.predict_links(load_markers(spark, data_dir), cutoff)
    _save_metrics(spark, f"{folder}/model", **predictions.weights)
    _save_metrics(
        spark,
        f"{folder}/report",
        hits=predictions.hits,
        in_degree_hits=predictions.in_degree_hits,
    )
    return predictions.rows


def host_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one embedding per host, for similarity search and clustering."""
    return materialize(
        embeddings.embed_hosts(build_host_link_graph(load_markers(spark, data_dir))),
        "host-embeddings",
    )


def anchor_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each linked host's topic distribution from anchor text, for building thematic collections."""
    return topics.anchor_topics(load_markers(spark, data_dir))


def _save_metrics(spark: SparkSession, path: str, **metrics: float | None) -> None:
    spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in metrics.items())
    ).write.json(path)

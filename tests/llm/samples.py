"""Sample test data. All texts, URLs and chat turns in these tests are synthetic."""

import random

import duckdb
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "?!…",
    "word",
    "It's they'll WE'VE 's' ''d x'",
    "  two  blanks \n line\u00a0break\u3000\u3000end  ",
    "<|endoftext|> <s> </s> <unk> <0x41> ▁a▁ ▁▁",
    "naïve İstanbul ΣΊΣΥΦΟΣ 漢字かな交じり文 😀👩‍👩‍👧 \x00\x1c\x85\ufffd 3½ 2024",
]


def random_text(seed, num_words=100, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}" + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    column_names = """id key row digest label score found node home part bands cost segment doc start end string rejected host
        path rule term weight words bag chat role_ capture payload original n_tokens a.b"""
    return df.withColumns(
        {name: F.lit(name) for name in column_names.split() if name not in df.columns}
    )


def run_duckdb_query(sql, data_dir, *table_names):
    connection = duckdb.connect()
    for table_name in table_names:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.execute(sql).fetchall()

"""Generate candidate SQL from report definitions, using a language model or a template."""

import pkgutil
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.functions.sql_text import (
    extract_query_from_reply,
    normalize_whitespace,
    build_template_query,
)
from tallygate.functions.text import is_non_empty, default_if_empty
from tallygate.operators.lookups import skew_join_summary
from tallygate.runtime.scratch import materialize
from tallygate.schemas import PENDING

DEFAULT_REQUEST = "Generate report"
MODEL_CONF_KEY = "spark.tallygate.model"

# A model adds ``reply`` and ``error_text`` to a DataFrame with ``report_name`` and ``full_prompt``.
Model = Callable[[DataFrame], DataFrame]


def build_generation_prompts(
    definitions: DataFrame, table: str, schema: StructType
) -> DataFrame:
    """Add the natural-language request as ``prompt`` and the model input as ``full_prompt``.

    The full prompt includes the request, the table name and the column names and types. It exposes
    nothing else about the definition or the data.
    """
    column_list = "".join(
        f"- {field.name} {field.dataType.simpleString()}\n" for field in schema
    )
    instructions = (
        f"Write one read-only Spark SQL query over the table {table}. Its columns are:\n{column_list}"
        "Answer with SQL only: no explanation, no code fence and no semicolon.\n"
        "The query has to answer this: "
    )
    prompt = default_if_empty("natural_language", DEFAULT_REQUEST)
    return definitions.withColumns(
        {"prompt": prompt, "full_prompt": F.concat(F.lit(instructions), prompt)}
    )


def add_fallback_sql(definitions: DataFrame, table: str) -> DataFrame:
    """Add each definition's unvalidated ``template_sql``, which is null if it has no measures."""
    return definitions.withColumn("template_sql", build_template_query(table))


def extract_sql(replies: DataFrame) -> DataFrame:
    """Add the ``sql_text`` extracted from each reply, and the extraction ``outcome``.

    The outcome is ``extracted`` if the reply contains a query, ``unchanged`` if it does not and is
    kept verbatim for manual review, and ``fallback`` if the call failed or returned nothing.
    """
    valid_reply = F.when(
        F.col("error_text").isNull() & is_non_empty("reply"), F.col("reply")
    )
    parsed_df = replies.withColumn("_query", extract_query_from_reply(valid_reply))
    outcome = (
        F.when(F.col("_query").isNotNull(), "extracted")
        .when(valid_reply.isNotNull(), "unchanged")
        .otherwise("fallback")
    )
    result_df = parsed_df.withColumns(
        {"outcome": outcome, "sql_text": F.coalesce("_query", valid_reply)}
    )
    return result_df.drop("_query")


def summarize_model_replies(replies: DataFrame) -> DataFrame:
    """Count model calls by outcome, and the distinct queries returned, for each report."""
    reply_counts = (
        extract_sql(replies)
        .groupBy(
            "report_name", "outcome", F.sha2(normalize_whitespace("sql_text"), 256)
        )
        .count()
    )

    def count_calls(outcome: str) -> Column:
        return F.sum(F.when(F.col("outcome") == outcome, F.col("count")).otherwise(0))

    return reply_counts.groupBy("report_name").agg(
        F.sum("count").alias("calls"),
        count_calls("fallback").alias("without_reply"),
        count_calls("unchanged").alias("without_sql"),
        count_calls("extracted").alias("with_sql"),
        F.count_if(F.col("outcome") == "extracted").alias("different_queries"),
    )


def make_live_model(
    completion_fn: Callable[[str], str | None], parallel_calls: int = 16
) -> Model:
    """Return a model that calls ``completion_fn`` on the executors, once per distinct prompt.

    ``completion_fn`` should be deterministic (e.g. temperature 0). An exception fails only the
    prompt that raised it. Replies are materialized, so downstream steps never repeat the calls.
    """

    def complete_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = []
            for prompt in batch["full_prompt"]:
                try:
                    results.append((completion_fn(prompt), None))
                except Exception as error:
                    results.append((None, repr(error)))
            yield batch.join(
                pd.DataFrame(results, batch.index, ["reply", "error_text"])
            )

    def add_replies(requests: DataFrame) -> DataFrame:
        prompts = requests.groupBy("full_prompt").agg(F.count("*").alias("n_rows"))
        replies = prompts.repartition(parallel_calls, "full_prompt").mapInPandas(
            complete_batches,
            "full_prompt string, n_rows long, reply string, error_text string",
        )
        salted_df = requests.withColumn("_spread", F.xxhash64(*requests.columns))
        return skew_join_summary(salted_df, replies, "full_prompt", "_spread").drop(
            "_spread"
        )

    return add_replies


def load_configured_model(spark: SparkSession) -> Model | None:
    """Load the live model set as ``package.module:function`` in the session config, if any."""
    function_path = spark.conf.get(MODEL_CONF_KEY, None)
    return (
        make_live_model(pkgutil.resolve_name(function_path)) if function_path else None
    )


def make_replay_model(replies: DataFrame) -> Model:
    """Return a model that replays the latest recorded reply for each report name."""
    latest = F.max_by(
        F.struct("reply", "error_text"), F.struct("requested_at", "reply_id")
    )
    latest_replies = replies.groupBy("report_name").agg(latest.alias("latest"))
    return lambda requests: requests.join(
        latest_replies.select("report_name", "latest.*"), "report_name", "left"
    )


def generate_sql(
    definitions: DataFrame, table: str, schema: StructType, model: Model | None = None
) -> DataFrame:
    """Add ``prompt``, ``generated_sql``, its ``author`` and the model's ``error_text``.

    Falls back to the template if there is no model or no usable reply, and records the reason in
    ``error_text``. The author is ``model`` or ``template``. Definitions with neither a usable reply
    nor a template are kept, with null SQL and author.
    """
    requests = add_fallback_sql(
        build_generation_prompts(definitions, table, schema), table
    )
    replies = extract_sql((model or _null_model)(requests))
    has_model_sql = F.col("sql_text").isNotNull()
    has_template_sql = F.col("template_sql").isNotNull()
    failure_reasons = (
        default_if_empty("error_text", "The model gave no reply"),
        F.when(~has_template_sql, "there are no measures for the template"),
    )
    return replies.select(
        *definitions.columns,
        "prompt",
        F.coalesce("sql_text", "template_sql").alias("generated_sql"),
        F.when(has_model_sql, "model")
        .when(has_template_sql, "template")
        .alias("author"),
        F.when(~has_model_sql, F.concat_ws(", and ", *failure_reasons)).alias(
            "error_text"
        ),
    )


def _null_model(requests: DataFrame) -> DataFrame:
    no_reply_columns = {
        "reply": F.lit(None).cast("string"),
        "error_text": F.lit("No model is configured"),
    }
    return requests.withColumns(no_reply_columns)


def stage_candidates(
    generated_df: DataFrame, user: str | None, now: datetime
) -> DataFrame:
    """Build a ``PENDING`` registry row per generated query, materialized to keep its UUID stable."""
    candidates = generated_df.dropna(subset="generated_sql").select(
        F.expr("uuid()").alias("id"),
        "report_name",
        "prompt",
        "generated_sql",
        F.lit(PENDING).alias("status"),
        (F.lit(user) if user else F.current_user()).alias("created_by"),
        F.lit(now).alias("created_at"),
    )
    return materialize(candidates, "candidates")

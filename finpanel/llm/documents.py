"""Document key and join helpers that handle null or duplicate ids and arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, xxhash64

from finpanel.operators.joins import broadcast_if_small
from finpanel.operators.reshape import quoted
from finpanel.session import pin_as_table


def document_key(docs: DataFrame) -> Column:
    """Return the composite key ``doc``, which sorts by ``doc_id`` with nulls last.

    A hash of the text distinguishes documents that share an id.
    """
    doc_id = docs["doc_id"]
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(docs["text"]).alias("version"),
    ).alias("doc")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate rows deterministically on ``doc_id`` and ``text``.

    If all ids are unique, only the id column is scanned and the input is returned unchanged.
    """
    if docs.select("doc_id").groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    keyed = docs.select(document_key(docs), struct("*").alias("row"))
    deduplicated = keyed.groupBy("doc").agg(
        expr("min_by(row, xxhash64(to_json(row))) AS row")
    )
    return pin_as_table(deduplicated.select("row.*"))


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join a materialized table with one row per ``doc``, replacing columns of the same name."""
    result_columns = [name for name in results.columns if name != "doc"]
    doc_columns = [
        docs[quoted(name)]
        for name in docs.columns
        if name.lower() not in result_columns
    ]
    # Project the join key as a separate column so the text is not shuffled if the caller drops it.
    join_key = "doc_" + "_" * max(map(len, docs.columns))
    keyed = docs.select(*doc_columns, document_key(docs).alias(join_key))
    return keyed.join(results.withColumnRenamed("doc", join_key), join_key).drop(
        join_key
    )


def drop_rejected(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag is false in ``filter_results``.

    The text is shuffled only if there are too many rejected keys to broadcast.
    """
    rejected = broadcast_if_small(filter_results.where("NOT kept").select("doc"))
    return docs.join(rejected, document_key(docs) == rejected["doc"], "left_anti")

"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

Totals are additive, so a corpus update only requires tokenizing the changed documents::

    ledger, tokenizers = TokenLedger(spark, location), {"v1": Vocabulary(spark, path)}
    ledger.commit("crawl-1", build_insert_deltas(count_tokens(docs, tokenizers)))
    ledger.commit("takedown-7", build_delete_deltas(count_tokens(deleted_docs, tokenizers)))
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, map_from_arrays

from finpanel.errors import LoadValidationError
from finpanel.llm.texts import map_texts
from finpanel.llm.tokenizing import SLICE_BYTES, Vocabulary
from finpanel.sources.files import Folder
from finpanel.sources.releases import find_latest_release, publish

_GROUP_KEYS = ("source", "lang", "tokenizer_version")
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, Vocabulary]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer_version`` and ``n_tokens``.

    ``tokenizers`` maps each version to its vocabulary. Every input row, including duplicates,
    yields one row per version. Texts are counted without truncation or special tokens, and a null
    text has 0 tokens.
    """
    vocabularies = list(tokenizers.values())
    count_columns = {
        version: f"count_{index}" for index, version in enumerate(tokenizers)
    }
    counts = map_texts(
        docs.select("doc_id", "source", "lang", "text"),
        lambda texts: [
            vocabulary.encoder().count(texts) for vocabulary in vocabularies
        ],
        ", ".join(f"{name} long" for name in count_columns.values()),
        SLICE_BYTES,
    )
    version_counts = map_from_arrays(
        lit(list(count_columns)), array(*count_columns.values())
    )
    return counts.select(
        "doc_id",
        "source",
        "lang",
        explode(version_counts).alias("tokenizer_version", "n_tokens"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Convert the token counts of inserted documents to positive deltas."""
    return counts.selectExpr(*_GROUP_KEYS, "1L AS n_documents", "n_tokens")


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Convert the token counts of deleted documents to negative deltas."""
    return counts.selectExpr(
        *_GROUP_KEYS, "-1L AS n_documents", "-n_tokens AS n_tokens"
    )


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for updated documents, whose source or language may also have changed."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


class TokenLedger:
    """Token totals stored at ``location``. Concurrent writers are not supported.

    A null source or language is a valid group key. Groups with no documents are omitted.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._receipts = Folder(spark, f"{location}/_batches")

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per group; empty before the first commit."""
        release = find_latest_release(self._spark, self._location)
        return (
            release.read("totals")
            if release
            else self._spark.createDataFrame([], _TOTALS_SCHEMA)
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas atomically and return whether the batch was new.

        Commits are idempotent: a previously committed batch id is skipped without reading its
        deltas. A batch that subtracts more than a group's total raises ``LoadValidationError``.
        """
        if self._has_committed(batch_id):
            return False
        sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
        totals = self.totals().unionByName(deltas).groupBy(*_GROUP_KEYS).agg(*sums)
        with publish(self._spark, self._location, {"batch_id": batch_id}) as draft:
            draft.write("totals", totals.where("n_documents != 0 OR n_tokens != 0"))
            if (
                not draft.read("totals")
                .where("n_documents <= 0 OR n_tokens < 0")
                .isEmpty()
            ):
                raise LoadValidationError(
                    f"batch {batch_id} removes counts that were never added"
                )
        return True

    def _has_committed(self, batch_id: str) -> bool:
        """Check for a commit marker, first backfilling the latest batch's from its release tag."""
        release = find_latest_release(self._spark, self._location)
        if release and not self._receipts.holds(
            _hash_batch_id(release.tags["batch_id"])
        ):
            self._receipts.write_text(
                _hash_batch_id(release.tags["batch_id"]), release.name
            )
        return self._receipts.holds(_hash_batch_id(batch_id))


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()

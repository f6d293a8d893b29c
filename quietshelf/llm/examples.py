"""Sample a size-limited set of labelled texts for training a classifier."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from quietshelf.llm.frames import text_bytes
from quietshelf.operators.ranking import dedup_first, top_k
from quietshelf.storage.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and total text bytes to sample per class."""

    rows: int = 4000
    size: int = 12 << 20


def sample_examples(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Materialize distinct pairs of ``label`` and untruncated ``text``, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, including null, are
    ignored. Null and empty texts are also dropped because they carry no training signal.
    """
    labels = labels.select("doc_id", col("label").cast("int")).distinct()
    order = [xxhash64("doc_id"), "doc_id"]
    by_class = [
        top_k(labels.filter(col("label") == label), order, limits.rows)
        for label in (0, 1)
    ]
    texts = docs.select("doc_id", text_bytes().alias("text"))
    candidates = texts.join(broadcast(by_class[0].union(by_class[1])), "doc_id")
    candidates = candidates.withColumn("size", octet_length("text"))
    candidates = candidates.filter(col("size").between(1, limits.size))

    candidates = materialize(
        dedup_first(candidates, ["doc_id", "label"], ["text"]), "drawn"
    )
    running_bytes = F.sum("size").over(Window.partitionBy("label").orderBy(*order))
    size_flags = candidates.select(
        "doc_id", "label", (running_bytes <= limits.size).alias("fits")
    )
    sampled = candidates.join(broadcast(size_flags.filter("fits")), ["doc_id", "label"])
    return materialize(sampled.select("label", "text").distinct(), "examples")

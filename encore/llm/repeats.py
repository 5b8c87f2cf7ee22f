"""What the searches for repeated passages share: which landmarks occur more than once.

A landmark is a number that depends only on a passage's own content, so two equal passages
have the same one. Documents first report their landmarks, a fraction of their positions;
only passages whose landmark occurs again are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LANDMARKS = "doc_id long, landmark long, again boolean"


def mark_shared(documents: DataFrame, landmarks: DataFrame) -> DataFrame:
    """``doc_id, text`` with ``shared``: the document's landmarks that occur in another one too,
    or again in itself; null if there are none.

    ``landmarks`` has one row for each document and landmark, so a passage that stands in most
    documents costs one small row for each, read in order and never held together."""
    same = Window.partitionBy("landmark").orderBy("doc_id")
    others = F.lag("doc_id").over(same).isNotNull() | F.lead("doc_id").over(same).isNotNull()
    found = landmarks.withColumn("others", others).where(F.col("others") | F.col("again"))
    return documents.select("doc_id", "text").join(found.groupBy("doc_id").agg(F.collect_list("landmark").alias("shared")), "doc_id", "left")


def landmark_rows(ids: pa.Array, document: np.ndarray, landmark: np.ndarray) -> pa.RecordBatch:
    """One row for each document and landmark, given the document (by its row) and landmark of
    every place; ``again`` says that there are several places."""
    order = np.lexsort((landmark, document))
    document, landmark = document[order], landmark[order]
    first = np.flatnonzero(np.append(True, (document[1:] != document[:-1]) | (landmark[1:] != landmark[:-1]))) if len(order) else order
    again = np.diff(first, append=len(order)) > 1
    return pa.RecordBatch.from_arrays([ids.take(pa.array(document[first])), pa.array(landmark[first].view(np.int64)), pa.array(again)], ["doc_id", "landmark", "again"])


def listed(column: pa.ListArray, document: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether each value is in its document's list (null: an empty one)."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    known = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(column)), sizes)
    return np.isin(salted(value, document), salted(known, owner))


def salted(value: np.ndarray, document: np.ndarray) -> np.ndarray:
    return value ^ (document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

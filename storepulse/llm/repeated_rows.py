"""Documents that a table holds more than once under the same id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.stage_tables import keep


def one_row_each(documents: DataFrame) -> DataFrame:
    """One row per ``doc_id``: of several, the smallest by its columns in their order. Rows without an id stay.

    Only ids are counted for all rows; texts move only for ids that are repeated.
    """
    repeated = keep(documents.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"))
                    .where("_rows > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return documents
    first = (documents.join(repeated, "doc_id", "left_semi").select(*documents.columns)
             .groupBy("doc_id").agg(F.min(F.struct(*documents.columns)).alias("_first")).select("_first.*"))
    return documents.join(repeated, "doc_id", "left_anti").select(*documents.columns).union(first)
